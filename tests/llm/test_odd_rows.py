"""Run every document operator and pipeline stage against a shared table of edge cases."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, collate, lit

import corpus_pipeline
from rollbook.llm.jaccard_join import group_similar_texts
from rollbook.llm.license_scan import scan_licenses
from rollbook.llm.line_dedup import remove_repeated_runs
from rollbook.llm.plans import mix_by_rotating_weights
from rollbook.llm.quality_rules import apply_quality_rules
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.toxicity import Lexicon, score_toxicity
from rollbook.llm.vocabularies import load_vocabulary
from tests.llm.brute_force import load_reference_encoder, generate_random_words

# 20,000 lines of five random words, ending with a synthetic toxic term and a license mention.
_WORDS = generate_random_words(random.Random(11), 100_000)
LONG_TEXT = (
    "\n".join(" ".join(_WORDS[n : n + 5]) for n in range(0, 100_000, 5))
    + " vorp MIT License"
)
SHORT_TEXT = "three short words"

PASSTHROUGH_COLUMNS = [
    "key",
    "node",
    "row",
    "count",
    "block",
    "_work",
    "_left_key",
    "a.b",
]
CONFLICTING_COLUMNS = [
    "score",
    "SIZE",
    "kept",
    "n_words",
    "removed_lines",
    "n_tokens",
    "position",
    "length",
]


def n_tokens(text: str) -> int:
    return len(load_reference_encoder("piece_bpe_32k.model")(text))


# Name -> (operator, result column, function returning expected values for empty/short/long text).
OPERATORS = {
    "tokens": (
        lambda docs: count_tokens(docs, load_vocabulary("piece_bpe_32k.model")),
        "n_tokens",
        lambda: [0, n_tokens(SHORT_TEXT), n_tokens(LONG_TEXT)],
    ),
    "mixing": (mix_by_rotating_weights, "size", lambda: [0, 3, 100_003]),
    "lines": (remove_repeated_runs, "removed_lines", lambda: [[], [], []]),
    "quality": (apply_quality_rules, "kept", lambda: [False, False, True]),
    "jaccard": (group_similar_texts, "n_shingles", lambda: [0, 1, 99_999]),
    "licenses": (scan_licenses, "score", lambda: [0.0, 0.0, 0.5]),
    "toxicity": (
        lambda docs: score_toxicity(docs, Lexicon({"vorp": 1})),
        "n_matches",
        lambda: [0, 0, 1],
    ),
}


@pytest.fixture
def odd_docs(frame):
    docs = frame(
        "doc_id long, text binary, lang string, source string, n_chars long",
        (1, None, None, None, None),
        (2, b"", "en", "a", 0),
        (3, SHORT_TEXT.encode(), "en", "a", 17),
        (3, SHORT_TEXT.encode(), "en", "a", 17),
        (4, LONG_TEXT.encode(), None, "b", len(LONG_TEXT)),
        (5, b"deliberately broken \xff\xc3 bytes", "en", None, None),
        (None, b"without an id", "en", "a", 13),
        (None, None, None, None, None),
    )
    text = collate(col("text").cast("string"), "UTF8_LCASE")
    return docs.withColumns(
        {
            "text": text,
            **dict.fromkeys(PASSTHROUGH_COLUMNS + CONFLICTING_COLUMNS, lit("mine")),
        }
    )


def collect_without_text(df) -> list:
    return df.drop("text", "clean_text").collect()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(odd_docs, name):
    operator, column, get_expected = OPERATORS[name]
    result = operator(odd_docs)
    actual = collect_without_text(result)
    assert Counter(row.doc_id for row in actual) == Counter(
        [1, 2, 3, 3, 4, 5, None, None]
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(row[name] == "mine" for row in actual for name in PASSTHROUGH_COLUMNS)
    empty, short, long = get_expected()
    expected_by_id = {1: empty, 2: empty, 3: short, 4: long}
    assert all(
        row[column] == expected_by_id[row.doc_id]
        for row in actual
        if row.doc_id in expected_by_id
    )

    empty_result = operator(odd_docs.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [1, 2, 3, 3, 4, 5, None, None]),
        ("line_dedup", [1, 2, 3, 3, 4, 5, None, None]),
        ("ngram_jaccard_join", [1, 2, 3, 4, 5, None, None]),
        ("mix_sources", [3, 3, 5, None] * 3),
    ],
)
def test_stage_preserves_input_columns(spark, odd_docs, small_extract, name, ids):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, small_extract)
    actual = collect_without_text(result)
    assert result.columns == odd_docs.columns
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    assert set(actual) <= set(collect_without_text(odd_docs))


def test_packing_includes_all_edge_case_rows(spark, odd_docs, small_extract):
    first_pieces = (
        corpus_pipeline.pack(spark, odd_docs, small_extract)
        .where("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        [1, 2, 3, 3, 4, 5, None, None]
    )
    assert {row.length for row in first_pieces if row.doc_id in (1, 2)} == {1}
