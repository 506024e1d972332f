"""Toxicity scoring tests. All insults and obfuscated spellings are synthetic test data."""

import random
import zlib

import pytest
from pyspark.sql.functions import expr

from rollbook.llm import plans
from rollbook.llm.lexicon_learning import learn_lexicon
from rollbook.llm.toxicity import Lexicon, normalize_words
from tests.helpers import by_key
from tests.llm.brute_force import read_column_by_id, generate_random_words

LEXICON = Lexicon(
    {"idiot": 1, "loser": 1, "scum": 1, "trash": 0.5, "moron*": 1, "shut up": 0.25}
)


@pytest.mark.parametrize(
    "text, term",
    [
        ("IDIOT!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot", "idiot"),
        ("@idiot", "idiot"),
        ("idiot$$$", "idiot"),
        ("іdіоt", "idiot"),
        ("ΙDΙΟΤ", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("𝐢𝐝𝐢𝐨𝐭", "idiot"),
        ("ìdï\u200bo\u0301t", "idiot"),
        ("10s3r", "loser"),
        ("$cum", "scum"),
        ("tr@5h", "trash"),
        ("m0ronic", "moron*"),
        ("Shut,\n UP", "shut up"),
    ],
)
def test_detects_obfuscated_terms(text, term):
    assert (
        LEXICON.assess(f"well {text} then").terms
        == LEXICON.assess(text).terms
        == [term]
    )


@pytest.mark.parametrize(
    "text", ["closer", "scumble", "oxymoron", "pond scum", "Tr4sh collection"]
)
def test_ignores_substring_matches_and_exception_phrases(text):
    assert LEXICON.assess(text) == (0.0, 0.0, 0, [])


def test_exception_phrase_suppresses_only_matches_within_its_span():
    assert LEXICON.assess("trash trash can trash canal pond scum scum").n_matches == 3


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_words("Pay $1055, 3!") == ["pay", "1055", "3"]


def test_score_increases_with_weight_and_decreases_with_length():
    texts = ["idiot idiot", "idiot", "trash", "idiot" + " fine" * 1000, "fine"]
    scores = [LEXICON.assess(text).score for text in texts]
    assert scores == sorted(set(scores), reverse=True) and scores[0] < 1


def test_learns_insults_without_overfitting_to_near_duplicates(frame):
    rng = random.Random(10)
    insults = ["snarp", "vorp", "quax"]
    duplicated_words = [*generate_random_words(rng, 50, vocabulary=10**6), *insults]
    examples = [(generate_random_words(rng, 50, 300), 0) for _ in range(400)]
    examples += [
        (generate_random_words(rng, 50, 300) + rng.sample(insults, 2), 1)
        for _ in range(40)
    ]
    examples += [
        (duplicated_words + generate_random_words(rng, 1), 1) for _ in range(15)
    ]
    docs = [(doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    lexicon = learn_lexicon(
        frame(
            "doc_id long, text string",
            *docs,
            *docs[:9],
            (None, "x"),
            (900, None),
            (901, "y"),
        ),
        frame(
            "doc_id long, toxic int",
            *labels,
            labels[0],
            (None, 1),
            (900, 1),
            (901, None),
        ),
    )
    assert set(lexicon.weights) == set(insults)
    assert lexicon.assess("what a v0rp, you SNARP").score > 0.5


def test_learned_stem_matches_unseen_inflections_but_not_benign_words(frame):
    rng = random.Random(11)
    insults = [f"snarp{vowel}{consonant}" for vowel in "aeou" for consonant in "dmnst"]
    examples = [
        *((word, 1) for word in insults),
        *[("snarpwood", 0)] * 3,
        *[("", 0)] * 300,
    ]
    docs = [
        (i, " ".join([*generate_random_words(rng, 50, 300), w]))
        for i, (w, _) in enumerate(examples)
    ]
    lexicon = learn_lexicon(
        frame("doc_id long, text string", *docs),
        frame(
            "doc_id long, toxic int",
            *((i, label) for i, (_, label) in enumerate(examples)),
        ),
    )
    assert set(lexicon.weights) == {"snarp*"}
    assert lexicon.assess("you SN4RPISH fellow").score > 0.5
    assert lexicon.assess("a chair of snarpwood").score == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_learned_lexicon_is_empty_unless_both_classes_are_present(frame, labels):
    docs = frame("doc_id long, text string", (1, "idiot"))
    lexicon = learn_lexicon(docs, frame("doc_id long, toxic int", *labels))
    assert lexicon.weights == {} and lexicon.assess("idiot").score == 0


def test_held_out_labels_do_not_leak_into_training(spark, small_extract, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_extract}/documents.parquet")
    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = plans.read_table(spark, small_extract, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original, retrained = (
        plans.trained_lexicon(spark, str(path)) for path in (small_extract, tmp_path)
    )
    assert original.weights and vars(original) == vars(retrained)


def test_toxicity_plan_has_high_precision_and_recall_on_held_out_documents(
    spark, data_dir
):
    extract_dir = str(data_dir / "sf0.1")
    scores = by_key(plans.toxicity_scores(spark, extract_dir))
    labels = read_column_by_id(extract_dir, "labels", "toxic")
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    outcomes = [
        (scores[i].predicted, label)
        for i, label in labels.items()
        if scores[i].held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
