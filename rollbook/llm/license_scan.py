"""Detect licence names and notices in text, including edited or truncated notices."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import plain_text, expand_struct
from rollbook.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from rollbook.llm.suffix_automaton import Match, SuffixAutomaton

# Translation table that lower-cases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# Templates of up to this many words must match in full, since the last word may be the version.
_SHORT_TEMPLATE_WORDS = 10

_SPANS_SCHEMA = "array<struct<label: string, start: long, end: long, n_matched: long, coverage: double>>"


class Span(NamedTuple):
    """A word range [`start`, `end`) matching `n_matched` words (fraction `coverage`) of a template."""

    label: str
    start: int
    end: int
    n_matched: int
    coverage: float


class Scan(NamedTuple):
    """Scan result: all licence name mentions, non-overlapping notices, and their sorted labels.

    `score` is the maximum of `coverage * (1 - 1 / n_matched)` over all spans. A two-word name alone
    scores 0.5, a complete notice nearly 1, and a text with neither 0.
    """

    n_words: int
    mentions: list[Span]
    notices: list[Span]
    labels: list[str]
    score: float


class LicenseScanner:
    """Scans text for licence `names` and `notices`, both given as (label, text) pairs.

    Names must match word for word. A notice is detected by chaining matches of at least `min_match`
    words that appear in order in both text and template, at most `max_gap` words apart. The chain
    must cover at least `min_coverage` of the template. Where notices overlap, the one with the
    highest `n_matched * coverage` is kept, with ties broken by position and then label.
    """

    def __init__(
        self,
        names: Iterable[tuple[str, str]] = LICENSE_NAMES,
        notices: Iterable[tuple[str, str]] = LICENSE_NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ) -> None:
        names = list(names)
        templates = [
            (label, split_words(text.encode())) for label, text in [*names, *notices]
        ]
        if min_match < 1 or not all(words for _, words in templates):
            raise ValueError("Matches, names and notices need at least one word.")
        self._n_names = len(names)
        self._templates = [(label, len(words)) for label, words in templates]
        self._automaton = SuffixAutomaton([words for _, words in templates], min_match)
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> Scan:
        words = split_words(text)
        matches_by_template = defaultdict(list)
        for match in self._automaton.maximal_matches(words):
            matches_by_template[match.template].append(match)

        mentions, notices = [], []
        for template_id, matches in matches_by_template.items():
            target_spans = mentions if template_id < self._n_names else notices
            target_spans.extend(self._spans(template_id, matches))
        mentions.sort(key=_span_sort_key)
        notices = _select_non_overlapping_spans(notices, len(words))
        spans = mentions + notices
        score = max(
            (span.coverage * (1 - 1 / span.n_matched) for span in spans), default=0.0
        )
        return Scan(
            len(words), mentions, notices, sorted({span.label for span in spans}), score
        )

    def _spans(self, template_id: int, matches: list[Match]) -> list[Span]:
        label, size = self._templates[template_id]
        if template_id < self._n_names or size <= _SHORT_TEMPLATE_WORDS:
            starts = (match.start for match in matches if match.length == size)
            return [Span(label, start, start + size, size, 1.0) for start in starts]
        return [
            Span(label, start, end, n_matched, n_matched / size)
            for start, end, n_matched in _chain_matches(matches, self._max_gap)
            if n_matched >= self._min_coverage * size
        ]


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan each document and add the `Scan` fields as columns. Positions are 0-based word offsets.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased, so line breaks
    and comment markers are ignored. Rows are scanned independently, including duplicates, with no
    shuffle. Null and empty texts have no words, no spans and a score of 0.
    """
    scan_udf = create_broadcast_udf(
        docs.sparkSession,
        (scanner or LicenseScanner()).scan,
        f"n_words long, mentions {_SPANS_SCHEMA}, notices {_SPANS_SCHEMA}, labels array<string>, score double",
    )
    return expand_struct(docs, scan_udf(plain_text().cast("binary")))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _chain_matches(
    matches: list[Match], max_gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the best chain ending at each of a template's sorted matches.

    Each chain is a (start, end, n_matched) tuple, where start and end are word offsets in the text.
    """
    active_chains = []
    for match in matches:
        end = match.start + match.length
        template_end = match.offset + match.length
        active_chains = [
            chain for chain in active_chains if chain[2] + max_gap >= match.start
        ]
        best = (match.length, match.start)
        for n_matched, start, prev_end, prev_template_end in active_chains:
            gain = min(match.length, end - prev_end, template_end - prev_template_end)
            if gain > 0 and prev_template_end + max_gap >= match.offset:
                best = max(best, (n_matched + gain, start))
        active_chains.append((*best, end, template_end))
        yield best[1], end, best[0]


def _select_non_overlapping_spans(spans: list[Span], n_words: int) -> list[Span]:
    covered_mask, selected = bytearray(n_words), []
    for span in sorted(
        spans, key=lambda span: (-span.n_matched * span.coverage, _span_sort_key(span))
    ):
        if not any(covered_mask[span.start : span.end]):
            covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=_span_sort_key)


def _span_sort_key(span: Span) -> tuple[int, str]:
    return span.start, span.label
