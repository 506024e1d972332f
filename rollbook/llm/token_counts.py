"""Compute exact token counts, distributing large documents across multiple tasks.

Large documents are split into overlapping chunks. Tokens near a chunk's edges may be wrong, but
adjacent chunks agree from any token boundary that is stable in both. Merging them at that boundary
reproduces the tokenisation of the full text. If an overlap contains no such boundary, the document
is retried with a larger overlap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count_if,
    every,
    lead,
    map_values,
    map_zip_with,
    octet_length,
    when,
)

from rollbook.frames import union_all
from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import join_results, digest, plain_text, valid_utf8_text
from rollbook.llm.vocabularies import Vocabulary
from rollbook.scratch import materialize_with_metrics

_WIDENING = 8


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, as if each text were encoded in one call.

    Texts of up to `chunk_size` bytes are encoded without a shuffle. Longer texts are shuffled in
    chunks of `chunk_size` plus `overlap` characters, and their duplicates are encoded only once.
    Neither parameter affects the result. Null and empty texts have zero tokens. Document ids are
    not used, so they may be null or duplicated.
    """
    if chunk_size < 1 or overlap < 1:
        raise ValueError("The chunk size and the overlap must be positive.")
    with_size = docs.withColumn("n_bytes", octet_length(plain_text()).cast("long"))
    is_large = col("n_bytes") > chunk_size
    count_udf = create_broadcast_udf(
        docs.sparkSession, lambda text: len(vocabulary.ids(text)), "long"
    )
    small_docs = with_size.where(~is_large).withColumn(
        "n_tokens", count_udf(valid_utf8_text())
    )

    large_docs = with_size.where(is_large)
    pending = large_docs.select(
        digest(plain_text()).alias("key"), valid_utf8_text().alias("text")
    )
    results = []
    while True:
        chunks = _cut(pending, max(chunk_size, 2 * overlap), overlap)
        counts, metrics = materialize_with_metrics(
            _merge_chunk_counts(_encode_chunks(chunks, vocabulary, overlap)),
            "token-counts",
            n_failed=count_if(~col("aligned")),
        )
        results.append(counts.where("aligned").select("key", "n_tokens"))
        if not metrics["n_failed"]:
            return small_docs.unionByName(
                join_results(large_docs, digest(plain_text()), union_all(results))
            )
        pending = pending.join(counts.where(~col("aligned")), "key", "left_semi")
        overlap *= _WIDENING


def _cut(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into distinct chunks that overlap by `overlap` characters.

    Deduplication also distributes the chunks across the cluster. Spark's `substring` is avoided
    because it scans from the start of the text, which would take quadratic time here.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                text = value.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield pa.record_batch(
                    {"key": [key] * len(starts), "start": starts, "text": chunks}
                )

    return texts.mapInArrow(
        split_into_chunks, "key binary, start long, text string"
    ).distinct()


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, overlap: int
) -> DataFrame:
    """Return each chunk's `n_tokens` and its stable token boundaries, keyed by overlap offset.

    `head` maps each boundary in the leading overlap to the number of tokens before it. `tail` maps
    each boundary in the trailing overlap to the number of tokens after it.
    """

    def encode(text: str) -> tuple[int, dict[int, int], dict[int, int]]:
        ends, is_stable_after = vocabulary.encode_with_offsets(text)

        def find_boundaries(start: int) -> dict[int, int]:
            low = start + vocabulary.margin
            high = min(start + overlap, len(text)) - vocabulary.margin
            candidates = (
                index for index, end in enumerate(ends[:-1]) if low <= end <= high
            )
            return {
                ends[index] - start: index + 1
                for index in candidates
                if is_stable_after(index)
            }

        tail = find_boundaries(max(len(text) - overlap, 0))
        return (
            len(ends),
            find_boundaries(0),
            {offset: len(ends) - n_before for offset, n_before in tail.items()},
        )

    encode_udf = create_broadcast_udf(
        chunks.sparkSession,
        encode,
        "n_tokens long, head map<int, int>, tail map<int, int>",
    )
    return chunks.select("key", "start", encode_udf("text").alias("c")).select(
        "key", "start", "c.*"
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Aggregate chunk counts into `n_tokens` per document, valid only when `aligned` is true."""
    next_head = lead("head").over(Window.partitionBy("key").orderBy("start"))
    # Boundaries found in only one chunk map to null. All shared boundaries yield the same count.
    double_counted = map_zip_with(
        "tail", "next_head", lambda _, n_after, n_before: n_after + n_before
    )
    n_overlap_tokens = when(col("next_head").isNull(), 0).otherwise(
        array_min(map_values(double_counted))
    )
    return (
        encoded.withColumn("next_head", next_head)
        .select("key", (col("n_tokens") - n_overlap_tokens).alias("own"))
        .groupBy("key")
        .agg(
            F.sum("own").alias("n_tokens"),
            every(col("own").isNotNull()).alias("aligned"),
        )
    )
