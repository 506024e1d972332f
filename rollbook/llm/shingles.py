"""Build word shingle sets and select each set's rarest shingles using exact corpus-wide counts.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead, texts
are grouped into batches, and each batch emits one row per hash-range shard, containing arrays of
its shingles in that range and their partial counts. Each shard aggregates these and returns an
array of totals. This limits skew: even a very common shingle is shuffled only once per batch.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from rollbook.llm.columns import digest
from rollbook.llm.memory import call_and_release

# Two sets that meet the similarity threshold share at least this many shingles in their prefixes.
PREFIX_OVERLAP = 2

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Counts are rounded up to a log-scale frequency level that fits in a byte. Level 0 is a count of 1.
_LEVELS_PER_DOUBLING = 3

_SETS_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "size": pa.int64(),
        "commonness": pa.float64(),
        "n_shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def hash_shingles(text: bytes, n_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text under `n_words` words is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for shift in range(1, min(n_words, len(words))):
        shingles = shingles[:-1] * _ODD_MULTIPLIER + hashes[shift:]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_shingle_sets(
    texts: DataFrame, n_batches: int, n_words: int, similarity: Fraction
) -> DataFrame:
    """Return one row per distinct `text`, with its digest as `node` and its shingle set's `size`.

    The remaining columns are null if the set shares too few shingles with the rest of the corpus
    to reach `similarity` with any other set:

    - `shingles`: the shingle hashes;
    - `n_shared`: the number of shingles that also occur in other texts;
    - `prefix`: the shared shingles, rarest first, needed to overlap any similar set's prefix;
    - `commonness`: the mean frequency level of the prefix.
    """
    batch = pmod(xxhash64("text"), lit(n_batches)).alias("batch")
    batches = (
        texts.groupBy(batch)
        .agg(collect_set("text").alias("texts"))
        .select("batch", transform("texts", digest).alias("nodes"), "texts")
    )
    partial_counts = batches.groupBy("batch").applyInArrow(
        lambda table: call_and_release(_report, table, n_words, n_batches),
        "sender long, shard long, hashes array<int>, counts array<int>",
    )
    frequency_levels = partial_counts.groupBy("shard").applyInArrow(
        lambda table: call_and_release(_compute_frequency_levels, table),
        "sender long, shard long, levels array<byte>",
    )
    cogrouped = batches.groupBy("batch").cogroup(frequency_levels.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda table, levels: call_and_release(
            _summarize_sets, table, levels, n_words, similarity
        ),
        from_arrow_schema(_SETS_SCHEMA),
    )


def _shingle_batch(batch: pa.Table, n_words: int) -> list[np.ndarray]:
    return [
        hash_shingles(text.as_buffer().to_pybytes(), n_words)
        for text in batch["texts"][0]
    ]


def _report(batch: pa.Table, n_words: int, n_shards: int) -> pa.Table:
    """Count a batch's shingles and return one row of partial counts per shard.

    The upper 32 bits of a hash select the shard, and only the lower 32 bits are emitted. Collisions
    inflate a shingle's frequency, which is harmless because they do so equally for every text.
    """
    hashes, counts = np.unique(
        np.concatenate(_shingle_batch(batch, n_words)), return_counts=True
    )
    shards, sizes = np.unique((hashes >> 32) * n_shards >> 32, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table(
        {
            "sender": pa.repeat(batch["batch"][0], len(shards)),
            "shard": shards.astype(np.int64),
            "hashes": pa.ListArray.from_arrays(offsets, hashes.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _compute_frequency_levels(reports: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the shingle frequency levels for each input row."""
    hashes, counts = (reports[name].combine_chunks() for name in ("hashes", "counts"))
    _, inverse = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(inverse, counts.flatten().to_numpy())
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.int8)[inverse]
    offsets = np.concatenate([[0], np.cumsum(hashes.value_lengths())])
    levels_by_batch = pa.ListArray.from_arrays(offsets, levels)
    return reports.select(["sender", "shard"]).append_column("levels", levels_by_batch)


def _summarize_sets(
    batch: pa.Table, answers: pa.Table, n_words: int, similarity: Fraction
) -> pa.Table:
    sets = _shingle_batch(batch, n_words)
    # Sorting by shard aligns the frequency levels with the batch's sorted shingles.
    batch_levels = (
        answers.sort_by("shard")["levels"].combine_chunks().flatten().to_numpy()
    )
    _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    levels_by_set = np.split(
        batch_levels[inverse], np.cumsum([len(s) for s in sets])[:-1]
    )

    rows = []
    for node, shingles, levels in zip(
        batch["nodes"][0].as_py(), sets, levels_by_set, strict=True
    ):
        size = len(shingles)
        n_shared = np.count_nonzero(levels)
        min_overlap = math.ceil(similarity * size)
        rows.append({"node": node, "size": size})
        if 0 < min_overlap <= n_shared:
            frequency_order = np.argsort(levels, kind="stable")
            prefix_indices = frequency_order[
                size - n_shared : size - min_overlap + PREFIX_OVERLAP
            ]
            rows[-1].update(
                commonness=levels[prefix_indices].mean(),
                n_shared=n_shared,
                prefix=shingles[prefix_indices].view(np.int64),
                shingles=shingles.view(np.int64),
            )
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)
