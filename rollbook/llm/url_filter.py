"""URL allowlist and blocklist matching by host and path, using a broadcast trie."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, translate

from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import valid_utf8_text, expand_struct

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)

# The normalized rule, as reported in the output, and its verdict.
RuleMatch = tuple[str, str]


def classify_urls(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` (if any) and `verdict`.

    A rule is a host followed by a path prefix, such as `example.org/es/`. It matches that host and
    its subdomains when the path starts with the prefix, even if the prefix ends mid-segment. The
    rule with the longest host takes precedence, then the one with the longest path. A rule in both
    lists blocks. Unmatched URLs get the `default` verdict.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. Rows are
    classified independently, duplicates included, without a shuffle.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}.")
    trie = RuleTrie(allow, block)
    classify_udf = create_broadcast_udf(
        pages.sparkSession,
        lambda host, path: trie.longest_match(host, path) or (None, default),
        "rule string, verdict string",
    )
    host, path = (
        regexp_extract(valid_utf8_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }
    return expand_struct(pages.withColumns(url_parts), classify_udf("host", "path"))


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by path segments.

    Lookup time is proportional to the URL length, regardless of the number of rules.
    """

    def __init__(self, allow: Iterable[str], block: Iterable[str]) -> None:
        self._root = _TrieNode()
        for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
            for rule in rules:
                self._add(rule, verdict)

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        segments = path.split("/")
        node, best_match = self._root, None
        for label in reversed(host.split(".")):
            node = node.subdomains.get(label)
            if node is None:
                break
            best_match = node.longest_path(segments) or best_match
        return best_match

    def _add(self, rule: str, verdict: str) -> None:
        host, slash, rest = rule.partition("/")
        if not host:
            raise ValueError(f"The rule {rule!r} names no host.")
        host = host.translate(_LOWER_CASE)
        path = slash + rest
        *parent_segments, last_segment = path.split("/")
        node = self._root
        for label in reversed(host.split(".")):
            node = node.subdomains.setdefault(label, _TrieNode())
        for segment in parent_segments:
            node = node.folders.setdefault(segment, _TrieNode())
        node.endings[last_segment] = (host + path, verdict)
        node.longest_ending = max(node.longest_ending, len(last_segment))


class _TrieNode:
    """A host label or path segment. `endings` maps prefixes of the next segment to rules."""

    def __init__(self) -> None:
        self.subdomains: dict[str, _TrieNode] = {}
        self.folders: dict[str, _TrieNode] = {}
        self.endings: dict[str, RuleMatch] = {}
        self.longest_ending = -1

    def longest_path(self, segments: list[str]) -> RuleMatch | None:
        node, best_match = self, None
        for segment in segments:
            for length in range(min(len(segment), node.longest_ending) + 1):
                best_match = node.endings.get(segment[:length], best_match)
            node = node.folders.get(segment)
            if node is None:
                break
        return best_match
