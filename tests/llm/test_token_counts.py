import random

import pytest

from rollbook.llm import plans, token_counts
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.vocabularies import load_vocabulary
from tests.helpers import multiset, rows
from tests.llm.brute_force import read_column_by_id, load_reference_encoder

# Synthetic edge cases for chunking: repeated characters, contractions, special tokens and rare Unicode.
TEXT_FRAGMENTS = [
    *[
        "the ",
        "Thing",
        " ",
        "    ",
        "\n",
        "\r\n\t",
        "it'll ",
        "'s",
        "1234567",
        "...",
        "ééé",
        "ﬁ",
    ],
    *[
        "<|endoftext|>",
        "<s>",
        "▁",
        "漢字かな",
        "𝄞🙂",
        "a" * 40,
        " " * 40,
        "\u00a0",
        "e\u0301",
        "\0",
    ],
]


def generate_edge_case_texts(n_texts: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(300)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(frame, name):
    texts = [
        *generate_edge_case_texts(120),
        "a" * 3001,
        " " * 2999,
        "ab" * 1500,
        "🙂" * 900,
    ]
    docs = frame("doc_id long, text string", *enumerate(texts))
    counts_df = count_tokens(docs, load_vocabulary(name), chunk_size=150, overlap=80)
    encode = load_reference_encoder(name)
    assert rows(counts_df.select("doc_id", "n_tokens")) == multiset(
        *((doc_id, len(encode(text))) for doc_id, text in enumerate(texts))
    )


def test_rechunks_only_documents_that_fail_to_align(frame, monkeypatch):
    attempts = []

    def cut_spy(texts, stride, overlap, original_cut=token_counts._cut):
        attempts.append((overlap, texts.count()))
        return original_cut(texts, stride, overlap)

    monkeypatch.setattr(token_counts, "_cut", cut_spy)
    prose = "plain words align at once. " * 150
    docs = frame("text string", (prose,), (prose[:950] + "=" * 200 + prose,))
    count_tokens(
        docs, load_vocabulary("piece_bpe_32k.model"), chunk_size=1000, overlap=64
    )
    assert attempts == [(64, 2), (512, 1)]


def test_fast_byte_level_encoder_matches_reference_token_ids(small_extract):
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    encode = load_reference_encoder("byte_bpe_50k.json")
    assert vocabulary._byte_pair_encoder is not None
    unicode_text = "".join(
        f"a{chr(code_point)}'s " for code_point in range(0, 0xD800, 7)
    )
    samples = read_column_by_id(small_extract, "documents", "text").values()
    for text in [
        *generate_edge_case_texts(200),
        *samples,
        unicode_text,
        "",
        " " * 1_100_000 + "x",
    ]:
        assert list(vocabulary.ids(text)) == encode(text)


def test_token_counts_plan_covers_every_document(spark, extract):
    encode = load_reference_encoder(plans.COUNTING_VOCABULARY)
    texts = read_column_by_id(extract, "documents", "text")
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert rows(plans.token_counts(spark, extract)) == multiset(
        *((*c, c[2] > 4096) for c in counts)
    )
