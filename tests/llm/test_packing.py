import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import plans
from rollbook.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from rollbook.llm.packing_plan import best_fit_decreasing, plan_sequences
from rollbook.llm.vocabularies import load_vocabulary
from tests.llm.brute_force import read_column_by_id, load_reference_encoder


def n_sequences(plan) -> int:
    return sum(pattern.n_sequences for pattern in plan)


def reference_best_fit_bin_count(histogram: dict[int, int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        space = min(
            (space for space in remaining_capacities if space >= length),
            default=capacity,
        )
        if space < capacity:
            remaining_capacities.remove(space)
        remaining_capacities.append(space - length)
    return len(remaining_capacities)


def count_gapless_sequences(packed: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_packs_all_pieces_and_is_no_worse_than_best_fit(histogram):
    plan = plan_sequences(histogram, 40)
    packed_counts = Counter()
    for pieces, count in plan:
        assert sum(pieces.elements()) <= 40
        packed_counts.update({length: n * count for length, n in pieces.items()})
    assert packed_counts == histogram
    best_fit_count = reference_best_fit_bin_count(histogram, 40)
    assert (
        n_sequences(plan)
        <= n_sequences(best_fit_decreasing(histogram, 40))
        == best_fit_count
    )


@pytest.mark.parametrize("histogram", [{4: 6, 3: 12}, {4: 6, 2: 6, 3: 12, 8: 6}])
def test_exact_fit_pairs_outperform_best_fit(histogram):
    min_sequences = sum(length * count for length, count in histogram.items()) // 10
    assert (
        n_sequences(plan_sequences(histogram, 10))
        == min_sequences
        < reference_best_fit_bin_count(histogram, 10)
    )


def test_exact_fit_triples_outperform_best_fit_with_large_counts():
    histogram = {8: 10**12, 4: 3 * 10**12, 11: 10**12, 3: 3 * 10**12}
    assert n_sequences(plan_sequences(histogram, 20)) == 2 * 10**12
    assert n_sequences(best_fit_decreasing(histogram, 20)) > 2 * 10**12


def test_packing_round_trips_document_tokens(frame, as_if_large):
    texts = [
        None,
        "",
        *(" a" * n for n in (15, 16, 31, 500)),
        *(" b" * (n % 7) for n in range(90)),
    ]
    docs = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(
        frame("doc_id long, text string", *docs), vocabulary, 16, end_id=2
    )
    result = pack_pieces(pieces, 16)
    packed = result.collect()
    count_gapless_sequences(packed, 16)

    sequences = {row.sequence_id: row for row in assemble_sequences(result).collect()}
    unpacked = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.piece):
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        unpacked[row.doc_id] += token_ids[row.offset : row.offset + row.length]
    encode = load_reference_encoder("byte_bpe_50k.json")
    for doc_id, text in docs:
        expected[doc_id] += [*encode(text or ""), 2]
    assert unpacked == expected


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_lengths(frame, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(frame("doc_id long, piece int, length long", (1, 0, length)), 16)


def test_packed_pieces_matches_reference_tokens_and_is_near_optimal(spark, extract):
    packed = plans.packed_pieces(spark, extract).collect()
    encode = load_reference_encoder(plans.PACKING_VOCABULARY)
    token_ids = {
        n: [*encode(text), 2]
        for n, text in read_column_by_id(extract, "documents", "text").items()
    }
    token_counts = Counter()
    for row in sorted(packed, key=lambda row: row.piece):
        assert row.start == token_counts[row.doc_id] and (
            row.piece == 0 or row.length == 1024
        )
        piece = token_ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        token_counts[row.doc_id] += row.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert count_gapless_sequences(packed, 1024) <= 1.005 * math.ceil(
        token_counts.total() / 1024
    )
