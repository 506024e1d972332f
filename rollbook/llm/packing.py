"""Pack tokenised documents into as few fixed-size training sequences as possible."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from rollbook.frames import create_local_dataframe
from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import valid_utf8_text
from rollbook.llm.packing_plan import Pattern, plan_sequences
from rollbook.llm.vocabularies import Vocabulary
from rollbook.operators.ordering import number_rows
from rollbook.scratch import materialize

# Token ids are stored as a contiguous buffer of this dtype. Read them with `numpy.frombuffer`.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLOTS_SCHEMA = "length long, first long, last long, each long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns only `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`
    and `ids`. Every piece after a document's first has `capacity` tokens. Null or empty text yields
    just `end_id`. Rows are not deduplicated by id, because a mix repeats rows intentionally.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def encode_and_split(text: str) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(vocabulary.ids(text), end_id).astype(TOKEN_ID_DTYPE)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        spans = zip([0, *ends], ends, strict=False)
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(spans)
        ]

    pieces_udf = create_broadcast_udf(
        docs.sparkSession,
        encode_and_split,
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
    )
    return docs.select("doc_id", inline(pieces_udf(valid_utf8_text())))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and contiguous.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; other lengths raise an
    error. Only the length histogram is collected to the driver. The resulting plan has a few rows
    per length and maps the n-th piece of each length to a slot. Pieces of equal length are ordered
    by a hash of their id, so that pieces adjacent in the corpus do not stay adjacent.
    """
    piece = struct("*").alias("piece")
    sort_key = xxhash64("doc_id", "piece").alias("order")
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = materialize(unassigned.select(piece, sort_key, length), "pieces")
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = plan_sequences(histogram, capacity)
    slots = create_local_dataframe(
        pieces.sparkSession, _generate_slots(plan), _SLOTS_SCHEMA
    )

    numbered = number_rows(materialized, ["order"], ["length"], name="number")
    slot_index = col("number") - col("first")
    return (
        numbered.join(broadcast(slots), "length")
        .where(col("number").between(col("first"), col("last")))
        .select(
            "piece.*",
            (col("first_sequence") + floor(slot_index / col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_index % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _generate_slots(plan: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that assign pieces `first` to `last` of a length, `each` per sequence."""
    assigned_counts, n_sequences = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, n_per_sequence in pattern.pieces.items():
            first = assigned_counts[length] + 1
            assigned_counts[length] += n_per_sequence * pattern.n_sequences
            yield length, first, assigned_counts[
                length
            ], n_per_sequence, n_sequences, offset
            offset += n_per_sequence * length
        n_sequences += pattern.n_sequences
