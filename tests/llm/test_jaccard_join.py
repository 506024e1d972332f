import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from rollbook.llm import jaccard_join, plans
from rollbook.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    group_similar_texts,
)
from tests.helpers import multiset, rows
from tests.llm.brute_force import (
    ascii_lower,
    read_column_by_id,
    reference_components,
    generate_random_words,
    split_words,
)

SCHEMA = "doc_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


def brute_force_jaccard_join(
    texts: dict[int, str], n_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - n_words, 0) + 1) if words else []
        shingles[doc_id] = {tuple(words[start : start + n_words]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    return [
        (n, len(shingles[n]), *group)
        for n, group in reference_components(shingles, edges).items()
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), vocabulary=40
        )
    return words


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate near-duplicates of varying length and similarity, including two large clusters."""
    rng = random.Random(seed)
    texts = [
        generate_random_words(rng, rng.randrange(8), vocabulary=3) for _ in range(60)
    ]
    for size, n_variants in [
        *((rng.randint(1, 90), 4) for _ in range(40)),
        (45, 60),
        (200, 60),
    ]:
        words = generate_random_words(rng, size, vocabulary=300)
        texts += [
            apply_random_edits(rng, words, rng.randrange(5)) for _ in range(n_variants)
        ]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "n_words, percent, settings",
    [
        (3, 90, {}),
        (5, 80, {"batch_bytes": 9000, "tile_shingles": 3000}),
        (1, 50, {"size_boundary": 0}),
        (2, 40, {"size_boundary": 30, "crowd_size": 1000}),
    ],
)
def test_all_join_strategies_match_brute_force(frame, n_words, percent, settings):
    texts = generate_near_duplicates(seed=percent)
    join = JaccardJoin(n_words, percent / 100, **settings)
    grouped = group_similar_texts(frame(SCHEMA, *texts.items()), join)
    assert rows(grouped.select(RESULT_COLUMNS)) == multiset(
        *brute_force_jaccard_join(texts, n_words, percent)
    )


def test_handles_threshold_ties_casing_short_texts_and_null_or_duplicate_ids(frame):
    docs = frame(
        SCHEMA,
        (1, "a b c d e f"),
        (2, "A  b\nc d e"),
        (3, "Été"),
        (4, "été"),
        (4, "été"),
        (None, " été "),
        (None, "no id"),
        (5, " "),
        (6, " "),
        (7, None),
    )
    grouped = group_similar_texts(docs, JaccardJoin(n_words=2, threshold=0.8))
    assert rows(grouped.select(*RESULT_COLUMNS, "kept")) == multiset(
        (1, 5, 1, 1, True),
        (2, 4, 1, 1, False),
        (3, 1, 0, 3, True),
        (4, 1, 1, 4, True),
        (4, 1, 1, 4, True),
        (None, 1, 1, 4, False),
        (None, 1, 0, None, True),
        *((n, 0, 0, n, True) for n in (5, 6, 7)),
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    probe_counts = []

    def compare_spy(members, probes, *args, compare=jaccard_join.compare_in_tiles):
        probe_counts.append(probes.count())
        return compare(members, probes, *args)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_spy)
    body = " ".join(generate_random_words(random.Random(9), 80))
    docs = spark.range(10_000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(body), "id").alias("text")
    )
    grouped = group_similar_texts(docs)
    assert rows(grouped.groupBy("n_links", "component_id").count()) == multiset(
        (9_999, 0, 10_000)
    )
    assert sum(probe_counts) == 10_000


def test_size_boundary_grows_with_posting_list_length(frame):
    def make_postings(n_blocks_per_list: int):
        return frame(
            "size long, block long, shingle long, position int",
            *(
                (size, block, size + position, position)
                for size, prefix_length in [(10, 2), (100, 12), (1000, 102)]
                for position in range(prefix_length)
                for block in range(n_blocks_per_list)
            ),
        )

    assert [choose_size_boundary(make_postings(n)) for n in (2, 20, 60)] == [
        10,
        100,
        1000,
    ]


def test_near_duplicate_groups_matches_brute_force(spark, small_extract):
    expected = brute_force_jaccard_join(
        read_column_by_id(small_extract, "documents", "text"), 3, 90
    )
    assert rows(
        plans.near_duplicate_groups(spark, small_extract).select(RESULT_COLUMNS)
    ) == multiset(*expected)
