import math

import numpy as np
import pytest

from rollbook.llm.embedding_dedup import ProjectionSearch, group_similar_vectors
from tests.helpers import multiset, rows
from tests.llm.brute_force import reference_components

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_components(vectors: np.ndarray) -> dict:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return reference_components(
        range(len(unit_vectors)),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
    )


def run_embedding_dedup(frame, vectors: np.ndarray, search: ProjectionSearch) -> dict:
    grouped = group_similar_vectors(
        frame(SCHEMA, *enumerate(vectors.tolist())), search
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in grouped)
    return {row.vec_id: (row.n_links, row.component_id) for row in grouped}


def test_finds_all_edges_in_clusters_larger_than_window(frame):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 24)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.93, 0.9999))
        for _ in range(200)
    ]
    vectors += [vectors[0]] * 40 + [vectors[1] * 3]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.92))
    vectors = rng.permutation(vectors)
    search = ProjectionSearch(recall=1 - 1e-9, window=4, run_size=16, block_size=32)
    assert run_embedding_dedup(frame, vectors, search) == brute_force_components(
        vectors
    )


def test_meets_target_recall_at_threshold_without_false_positives(frame):
    rng = np.random.default_rng(2)
    bases = rng.standard_normal((1500, 64))
    above_threshold = [
        make_vector_at_cosine(rng, base, 0.9001) for base in bases[:1000]
    ]
    below_threshold = [
        make_vector_at_cosine(rng, base, 0.8999) for base in bases[1000:]
    ]
    search = ProjectionSearch(recall=0.95, window=8, run_size=8, block_size=64)
    actual = run_embedding_dedup(
        frame, np.vstack([bases, above_threshold, below_threshold]), search
    )
    assert sum(actual[1500 + base_id] == (1, base_id) for base_id in range(1000)) >= 950
    assert all(actual[base_id] == (0, base_id) for base_id in range(1000, 1500))
    assert max(n_links for n_links, _ in actual.values()) == 1


def test_sketch_hamming_threshold_separates_similar_and_unrelated_pairs():
    rng = np.random.default_rng(3)
    max_distance = ProjectionSearch().max_flips(240)
    similar, unrelated = rng.binomial(
        240, [[math.acos(0.9) / math.pi], [0.5]], (2, 10**5)
    )
    assert similar.max() <= max_distance < unrelated.min()
    assert ProjectionSearch(threshold=1).max_flips(240) == 0


def test_handles_edge_case_vectors_ids_and_column_names(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
    ]
    vectors = frame(
        f"{SCHEMA}, kept string, node string",
        *(
            (*row, "old", "x")
            for row in [
                *enumerate(invalid_vectors),
                *similar_rows,
                (22, [1.0, 2.0, 0.0]),
            ]
        ),
    )
    grouped = group_similar_vectors(vectors)
    assert rows(
        grouped.select("vec_id", "n_links", "component_id", "kept", "node")
    ) == multiset(
        *((n, 0, n, True, "x") for n in [*range(len(invalid_vectors)), 22]),
        (20, 2, 20, True, "x"),
        (20, 2, 20, True, "x"),
        (21, 2, 20, False, "x"),
        (None, 2, 20, False, "x"),
    )


def test_empty_input_returns_no_rows(frame):
    assert group_similar_vectors(frame(SCHEMA)).collect() == []


def test_pass_count_grows_with_table_size_to_maintain_recall():
    search = ProjectionSearch()
    pass_counts = [search.n_passes(search.run_bits(n)) for n in (10**3, 10**6, 10**9)]
    assert pass_counts == sorted(set(pass_counts))
    with pytest.raises(ValueError):
        ProjectionSearch(recall=1)
