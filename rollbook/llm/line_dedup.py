"""Deduplicate runs of lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) uses the minimum hash of each window as a
fingerprint. Here a window is a run of lines just long enough to qualify for removal, so two copies
of any such run are guaranteed to share a fingerprint.

Positions that share a fingerprint are not compared pairwise, because a single line may occur in a
third of the corpus. Each position is instead extended in both directions to every window that
selected its fingerprint, and each window is compared only with its first occurrence. Overlapping
windows together cover the whole run.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    sequence,
    sort_array,
    struct,
    substring,
)
from xxhash import xxh3_128_digest

from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import join_results, document_key, plain_text, remove_lines
from rollbook.operators.joins import lookup_join
from rollbook.scratch import frees_scratch, materialize

_HASH_BYTES = 16
_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: long,
    surroundings: binary,
    windows: array<struct<skip: int, n_lines: int, first_line: int, last_line: int>>
>>"""


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from `text` every qualifying run of lines that also starts earlier in the corpus.

    A run qualifies if it has at least `min_lines` lines or `min_words` words, so one long paragraph
    is enough. Occurrences are ordered by `doc_id` and line number, and the earlier one may be in the
    same document. The first occurrence of every line is therefore kept. Lines are split on line
    feeds and compared by their words. Blank lines are ignored when matching and are removed only
    inside a removed run.

    Adds `removed_lines`, the sorted 0-based numbers of the removed lines. A text with no removed
    lines is unchanged, even if null, and a text with all lines removed becomes empty. Duplicate rows
    are not deduplicated against each other. Null ids sort last, and documents that share an id are
    ordered by a hash of their text.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run must have at least one line and one word.")
    annotated_docs = join_results(
        docs, document_key(), _find_repeated_lines(docs, min_lines, min_words)
    )
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    text = remove_lines(col("text").cast("string"), removed_lines)
    return annotated_docs.withColumns({"text": text, "removed_lines": removed_lines})


@frees_scratch
def _find_repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    winnow_udf = create_broadcast_udf(
        docs.sparkSession,
        lambda text: winnow(text, min_lines, min_words),
        _FINGERPRINTS_SCHEMA,
    )
    fingerprints = docs.select(
        document_key().alias("key"), inline(winnow_udf(plain_text().cast("binary")))
    )
    positions = materialize(fingerprints, "fingerprints")
    duplicate_fingerprints = positions.groupBy("fingerprint").count().where("count > 1")
    matches = lookup_join(
        positions, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )

    line_hashes = substring(
        "surroundings", col("skip") * _HASH_BYTES + 1, col("n_lines") * _HASH_BYTES
    )
    windows = matches.select("key", "surroundings", inline("windows")).select(
        line_hashes.alias("lines"),
        struct("key", "first_line").alias("place"),
        "last_line",
    )
    windows = materialize(windows, "extensions")
    first_occurrences = (
        windows.groupBy("lines")
        .agg(F.min("place").alias("original"), count("*").alias("count"))
        .where("count > 1")
    )
    duplicates = lookup_join(windows, first_occurrences, ["lines"], "inner").where(
        "place != original"
    )
    return (
        duplicates.select(
            "place.key", explode(sequence("place.first_line", "last_line")).alias("n")
        )
        .groupBy("key")
        .agg(sort_array(collect_set("n")).alias("removed_lines"))
    )


def winnow(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Return a fingerprint for each line that has the minimum hash in at least one window.

    Each entry includes the context needed to extend it: the hashes of the surrounding lines, and
    the positions of its windows within those hashes and within the text.
    """
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            line_numbers.append(line_number)
            hashes.append(xxh3_128_digest(b" ".join(words)))
            word_counts.append(len(words))

    windows_by_min_index = defaultdict(list)
    for start, stop in _find_minimal_windows(word_counts, min_lines, min_words):
        windows_by_min_index[hashes.index(min(hashes[start:stop]), start)].append(
            (start, stop)
        )

    fingerprints = []
    for min_index, windows in windows_by_min_index.items():
        low, high = windows[0][0], max(stop for _, stop in windows)
        positions = [
            (a - low, b - a, line_numbers[a], line_numbers[b - 1]) for a, b in windows
        ]
        fingerprint = int.from_bytes(hashes[min_index][:8], signed=True)
        fingerprints.append((fingerprint, b"".join(hashes[low:high]), positions))
    return fingerprints


def _find_minimal_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> list[tuple[int, int]]:
    """Return the shortest qualifying run starting at each line, and the shortest ending at each.

    Every line of a qualifying run is covered by one of these windows that lies within the run.
    """
    prefix_sums = [0, *accumulate(word_counts)]
    windows = set()
    for boundary, word_offset in enumerate(prefix_sums):
        stop = min(
            boundary + min_lines, bisect_left(prefix_sums, word_offset + min_words)
        )
        if stop <= len(word_counts):
            windows.add((boundary, stop))
        start = max(
            boundary - min_lines, bisect_right(prefix_sums, word_offset - min_words) - 1
        )
        if start >= 0:
            windows.add((start, boundary))
    return sorted(windows)
