import random

import pytest

from rollbook.llm import plans
from rollbook.llm.line_dedup import remove_repeated_runs, winnow
from tests.helpers import multiset, rows
from tests.llm.brute_force import read_column_by_id, split_words

SCHEMA = "doc_id long, text string"


def brute_force_line_dedup(
    texts: dict[int, str], min_lines: int, min_words: int
) -> dict[int, str]:
    """Deduplicate each run of lines against all earlier runs. Assumes no blank lines."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        words = [tuple(split_words(line)) for line in lines]
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(words[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed.update(range(start, stop))
                seen.add(run)
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return result


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (5, 9)])
def test_removes_only_later_duplicates_of_long_runs(
    frame, as_if_large, min_lines, min_words
):
    rng = random.Random(6)
    lines = [
        " ".join([f"line{n}"] * size)
        for n, size in enumerate([1, 1, 1, 2, 2, 4, 6, 10])
    ]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for n in range(150)}
    cleaned = remove_repeated_runs(frame(SCHEMA, *texts.items()), min_lines, min_words)
    expected = brute_force_line_dedup(texts, min_lines, min_words)
    assert rows(cleaned.select("doc_id", "text")) == multiset(*expected.items())


def test_handles_whitespace_blank_lines_nulls_and_duplicate_rows(frame):
    docs = frame(
        SCHEMA,
        (None, "a\nb b\nc"),
        (1, "a\nb b\nc"),
        (1, "a\nb b\nc"),
        (2, "own\n\n a\r\n\nb\tb\nc\n\nend"),
        (3, "a\nb b\nother"),
        (4, "\n\n\n\n"),
        (5, "\n\n\n\n"),
        (6, None),
    )
    assert {
        (r.doc_id, r.text, *r.removed_lines)
        for r in remove_repeated_runs(docs).collect()
    } == {
        (None, "", 0, 1, 2),
        (1, "a\nb b\nc"),
        (2, "own\n\n\nend", 2, 3, 4, 5),
        (3, "a\nb b\nother"),
        (4, "\n\n\n\n"),
        (5, "\n\n\n\n"),
        (6, None),
    }


def test_winnowing_selects_about_two_lines_per_window():
    text = "\n".join(f"line {n}" for n in range(5000)).encode()
    assert len(winnow(text, min_lines=9, min_words=50)) == pytest.approx(1000, rel=0.1)


def test_deduplicated_lines_matches_brute_force(spark, small_extract):
    expected = brute_force_line_dedup(
        read_column_by_id(small_extract, "documents", "text"), 3, 50
    )
    result = plans.deduplicated_lines(spark, small_extract)
    assert rows(result.select("doc_id", "text")) == multiset(*expected.items())
