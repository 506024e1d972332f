import random
from collections import Counter
from itertools import accumulate

import pytest

from rollbook.llm import plans
from rollbook.llm.mixing import expand_mix, mix_sources
from tests.helpers import multiset, get_physical_plan, rows
from tests.llm.brute_force import split_words


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: int, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: w for source, w in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            s: remaining * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def sum_by_source(records, column: str) -> Counter:
    totals = Counter()
    for record in records:
        totals[record.source] += record[column]
    return totals


def test_sources_meet_targets_after_budget_redistribution(frame):
    rng = random.Random(4)
    sources = (
        ["Z"] * 400 + ["a"] * 150 + ["b"] * 4 + ["c"] * 45 + ["é"] * 80 + [None] * 60
    )
    docs = frame(
        "doc_id long, text string, source string",
        *(
            (n, "word\t" * rng.randrange(40), source)
            for n, source in enumerate(sources)
        ),
    )
    result = plans.mix_by_rotating_weights(docs)
    mixed = result.collect()
    sizes = sum_by_source(mixed, "size")
    sampled_sizes = sum_by_source(mixed, "taken")
    weights = {"Z": 1, "a": 2, "b": 3, "c": 1, "é": 2, None: 3}
    targets = reference_mixing_targets(sizes, weights, sizes.total())

    assert len(mixed) == len(sources)
    for row in mixed:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
    assert all(
        abs(sampled_sizes[source] - target) < 40 for source, target in targets.items()
    )
    assert sizes.total() - 40 < sampled_sizes.total() <= sizes.total()
    assert "Python" not in get_physical_plan(result)


def test_mix_is_ordered_by_finish_time_regardless_of_partitioning(frame, as_if_large):
    rng = random.Random(5)
    docs = frame(
        "doc_id long, text string, source string, n_tokens int",
        *((n, "", rng.choice("aaab"), rng.randint(1, 9)) for n in range(300)),
    )

    def collect_mix(df):
        mixed = mix_sources(df, {"a": 1, "b": 1}, budget=1600, size="n_tokens")
        return sorted(expand_mix(mixed).collect(), key=lambda row: row.position)

    stream = collect_mix(docs)
    assert [row.position for row in stream] == [
        0,
        *accumulate(row.size for row in stream[:-1]),
    ]
    cumulative_sizes, finish_times = Counter(), []
    for row in stream:
        cumulative_sizes[row.source] += row.size
        finish_times.append(cumulative_sizes[row.source] / row.target)
    assert finish_times == sorted(finish_times)
    first_ids = [row.doc_id for row in stream if row.source == "a"][:20]
    assert first_ids != sorted(first_ids)
    assert collect_mix(docs.repartition(7)) == stream


def test_enforces_epoch_cap_when_budget_exceeds_available_data(frame):
    docs = frame(
        "doc_id long, text string, source string",
        (1, "a b", "small"),
        (1, "a b", "small"),
        (2, None, "small"),
        (3, " ", "blank"),
        (4, "a b c", "unlisted"),
        (5, "a", "unwanted"),
    )
    mixed = mix_sources(
        docs, {"small": 1, "blank": 5, "unwanted": 0, "absent": 2}, budget=1000
    )
    assert rows(
        mixed.select("doc_id", "size", "source_size", "target", "taken")
    ) == multiset(
        (1, 2, 4, 12.0, 6),
        (1, 2, 4, 12.0, 6),
        (2, 0, 4, 12.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 3, 3, 0.0, 0),
        (5, 1, 1, 0.0, 0),
    )
