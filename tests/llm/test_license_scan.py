import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import plans
from rollbook.llm.license_scan import LicenseScanner
from rollbook.llm.license_texts import LICENSE_NOTICES
from rollbook.llm.suffix_automaton import Match, SuffixAutomaton
from tests.helpers import by_key
from tests.llm.brute_force import ascii_lower, read_column_by_id

SCANNER = LicenseScanner()
MIT = dict(LICENSE_NOTICES)["mit"]
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def scan(text: str):
    return SCANNER.scan(text.encode())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=4),
    st.text("abcd", max_size=20),
    st.integers(1, 4),
)
def test_suffix_automaton_finds_exactly_the_maximal_matches(
    templates, text, min_length
):
    expected = []
    for template_index, template in enumerate(templates):
        for start in range(len(text)):
            for offset in range(len(template)):
                if start and offset and text[start - 1] == template[offset - 1]:
                    continue
                suffix = template[offset:]
                length = max(
                    n
                    for n in range(len(suffix) + 1)
                    if text.startswith(suffix[:n], start)
                )
                if length >= min(min_length, len(template)):
                    expected.append(Match(start, length, template_index, offset))
    assert SuffixAutomaton(templates, min_length).maximal_matches(text) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "label, notice", LICENSE_NOTICES, ids=[n[0] for n in LICENSE_NOTICES]
)
def test_distinguishes_similar_licenses_in_code_comments(label, notice):
    commented = notice.upper().replace("\n", "\r\n * ")
    (span,) = scan(f"two words /* {commented} */ int main").notices
    assert (span.label, span.start, span.coverage) == (label, 2, 1.0)


def test_edited_notice_is_merged_into_one_span():
    edited = MIT.replace("free of charge", "gratis").replace(
        "merge,", "merge, bend, fold,"
    )
    result = scan(edited.replace("subject to the following conditions", "if"))
    (span,) = result.notices
    assert (span.label, span.start, span.end) == ("mit", 0, result.n_words)
    assert 0.85 < span.coverage < 1 and 0.85 < result.score < 1


def test_ignores_out_of_order_or_distant_fragments():
    words = MIT.split()
    fragments = [
        " ".join(words[start : start + 15]) for start in range(0, len(words), 15)
    ]
    assert scan(" ".join(reversed(fragments))).labels == []
    assert scan((" filler" * 30 + " ").join(fragments)).labels == []


def test_reports_every_mention_and_notice():
    result = scan(f"MIT-license {MIT} éMIT license permit license " * 500)
    assert (len(result.mentions), len(result.notices), result.labels) == (
        500,
        500,
        ["mit"],
    )
    assert scan("mit_LICENSE").score == 0.5


def test_license_findings_matches_brute_force_phrase_search(spark, extract):
    findings = by_key(plans.license_findings(spark, extract))
    for doc_id, text in read_column_by_id(extract, "documents", "text").items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        mentions = {
            start: label
            for start in range(len(words))
            for n in (2, 3)
            if (label := PHRASES.get(" ".join(words[start : start + n])))
        }
        first = min(mentions, default=None)
        last = max(mentions, default=None)
        labels = sorted(set(mentions.values()))
        row = findings[doc_id]
        assert row[1:6] == (len(words), len(mentions), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert "cc-by-nc-4.0" in {row.labels for row in findings.values()}
