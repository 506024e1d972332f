"""Toxicity scoring with a weighted lexicon that handles obfuscated spellings."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from rollbook.llm.broadcasting import create_broadcast_udf
from rollbook.llm.columns import valid_utf8_text, expand_struct

STEM_WILDCARD = "*"

# Added to the word count as smoothing, so that one match does not dominate a very short text.
PADDING_WORDS = 100

# Allowlist of harmless English phrases that contain an otherwise toxic word.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage can",
    "garbage collect*",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin",
    "trash can",
    "trash collect*",
)

# Maps each Latin letter to its lowercase Cyrillic, Greek and other homoglyphs.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еєε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "јϳ",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_CAPITAL_HOMOGLYPHS = str.maketrans("ΗΝΥ", "hny")
_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Maps leetspeak digits and symbols to letters. 1 represents both i and l.
_LEETSPEAK_TO_LETTERS = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_LEETSPEAK_SYMBOLS = "@$!"
_SYMBOLS_TO_SPACES = str.maketrans(_LEETSPEAK_SYMBOLS, " " * len(_LEETSPEAK_SYMBOLS))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the `ToxicityAssessment` fields as columns: a `score` from 0 to 1 and match details.

    Only the text column is read, so rows are scored independently, duplicates included, without a
    shuffle. Null and empty texts score 0.
    """
    assess_udf = create_broadcast_udf(
        docs.sparkSession,
        lexicon.assess,
        "score double, density double, n_matches long, terms array<string>",
    )
    return expand_struct(docs, assess_udf(valid_utf8_text()))


class ToxicityAssessment(NamedTuple):
    """`density` is the total match weight per word. `terms` lists the distinct matches, sorted."""

    score: float
    density: float
    n_matches: int
    terms: list[str]


class Lexicon:
    """Positively weighted terms, and exception phrases that suppress matches inside them.

    Entries match whole words after `normalize_words`. A trailing `*` makes the last word a prefix
    match. If several terms start at the same word, the highest weight wins, with ties going to the
    term that sorts last. A text whose density equals `midpoint` scores 0.5.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = COMMON_EXCEPTIONS,
        midpoint: float = 0.01,
    ) -> None:
        if midpoint <= 0 or not all(weight > 0 for weight in weights.values()):
            raise ValueError("The midpoint and all weights must be positive.")
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self.midpoint = midpoint

    def assess(self, text: str) -> ToxicityAssessment:
        words = normalize_words(text)
        matches = self._matches(f" {' '.join(words)} ") if len(self._automaton) else []
        density = sum(weight for weight, _ in matches) / (len(words) + PADDING_WORDS)
        score = density**2 / (density**2 + self.midpoint**2)
        return ToxicityAssessment(
            score, density, len(matches), sorted({term for _, term in matches})
        )

    def _matches(self, normalized_text: str) -> list[tuple[float, str]]:
        hits_by_start = defaultdict(list)
        for end, (length, weight, term) in self._automaton.iter(normalized_text):
            word_end = normalized_text.index(" ", end)
            hits_by_start[end - length].append((word_end, weight, term))
        matches, exception_end = [], -1
        for _, hits in sorted(hits_by_start.items()):
            exception_end = max(
                [exception_end, *(end for end, weight, _ in hits if not weight)]
            )
            if candidates := [
                (weight, term) for end, weight, term in hits if end > exception_end
            ]:
                matches.append(max(candidates))
        return matches

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton of terms and zero-weight exceptions, space-padded to match whole words."""
        automaton = ahocorasick.Automaton()
        terms = sorted((weight, term) for term, weight in self.weights.items())
        for weight, entry in [*terms, *((0, phrase) for phrase in self.exceptions)]:
            if words := normalize_words(entry):
                pattern = (
                    " "
                    + " ".join(words)
                    + ("" if entry.endswith(STEM_WILDCARD) else " ")
                )
                automaton.add_word(pattern, (len(pattern), weight, entry))
        automaton.make_automaton()
        return automaton


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing obfuscated spellings to a canonical form.

    Folds case, strips accents and invisible characters, maps homoglyphs to Latin and replaces l
    with i. Digits adjacent to a letter are decoded as leetspeak, as are `@`, `$` and `!` inside a
    word and `$` at its start. Standalone numbers are unchanged, and everything else is a separator.
    """
    return _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, text.translate(_CHARACTER_NORMALIZATION_TABLE)
    ).split()


def _decode_leetspeak(match: re.Match) -> str:
    chars, text, (start, end) = match[0], match.string, match.span()
    after_letter = text[start - 1 : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return chars.translate(_SYMBOLS_TO_SPACES)
    if not after_letter:
        chars = chars.lstrip(_LEETSPEAK_SYMBOLS if chars.startswith("$$") else "@!")
    if not before_letter:
        chars = chars.rstrip(_LEETSPEAK_SYMBOLS)
    return chars.translate(_LEETSPEAK_TO_LETTERS)


class _CharacterNormalizationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code)).translate(
            _CAPITAL_HOMOGLYPHS
        )
        letters = decomposed.casefold().translate(_TO_LATIN).replace("l", "i")
        self[code] = "".join(
            character if character.isalnum() or character in _LEETSPEAK_SYMBOLS else " "
            for character in letters
            if unicodedata.category(character) not in ("Mn", "Mc", "Me", "Cf")
        )
        return self[code]


_CHARACTER_NORMALIZATION_TABLE = _CharacterNormalizationTable()
