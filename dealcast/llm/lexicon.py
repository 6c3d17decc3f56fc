"""Lexicon term matching that handles obfuscation such as homoglyphs and leetspeak."""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

import ahocorasick

# Map Cyrillic and Greek letters to their Latin homoglyphs.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
    **dict(zip("ΖΗΜΝΥ", "zhmny", strict=True)),
}
# Leetspeak substitutions. The digit 1 is left as is because it can mean either i or l.
_LEET_TRANSLATION = str.maketrans("0345789@$!|", "oeastbgas11")
_LEET_PATTERN = re.compile(r"[0-9@$!|]+")
_LEET_SYMBOLS = "@$!|"
_SYMBOLS_TO_SPACES = str.maketrans(_LEET_SYMBOLS, " " * len(_LEET_SYMBOLS))
_EXCEPTION = -1


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code: int) -> str:
        self[code] = "".join(map(self._plain, unicodedata.normalize("NFKC", chr(code))))
        return self[code]

    @staticmethod
    def _plain(char: str) -> str:
        category = unicodedata.category(char)
        if category[0] in "LN" or char in _LEET_SYMBOLS:
            return (
                _HOMOGLYPHS.get(char)
                or _HOMOGLYPHS.get(char.lower())
                or char.lower()[0]
            )
        return (
            ""
            if category == "Cf" or unicodedata.combining(char)
            else char if category[0] == "M" else " "
        )


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits adjacent to a letter, symbols inside a word, and a word's leading @ or $ as letters."""
    chars, text = match[0], match.string
    after_letter = text[match.start() - 1] != " "
    before_letter = text[match.end()] != " "
    if not after_letter and not before_letter:
        return chars.translate(_SYMBOLS_TO_SPACES)
    chars = chars if before_letter else chars.rstrip(_LEET_SYMBOLS)
    return (chars if after_letter else chars.lstrip("!|")).translate(_LEET_TRANSLATION)


def fold(text: str) -> list[str]:
    """Tokenize text into lowercase words, normalizing homoglyphs and leetspeak.

    Removes invisible characters and uncomposed combining marks. Keeps accents, as many languages use them to
    distinguish words.
    """
    normalized = unicodedata.normalize("NFC", text).translate(_NORMALIZATION_TABLE)
    return _LEET_PATTERN.sub(_decode_leetspeak, f" {normalized} ").split()


def _fold_confusables(text: str) -> str:
    return text.replace("l", "i").replace("1", "i")


def _build_term_pattern(term: str) -> str:
    """Normalize a term and pad it with spaces that mark word boundaries."""
    words = fold(term)
    if not words:
        raise ValueError(f"the term {term!r} has no words")
    return " " + " ".join(words) + ("" if term.endswith("*") else " ")


class LexiconMatcher:
    """Match ``terms`` with a single Aho-Corasick automaton, ignoring occurrences inside ``exceptions``.

    Both contain words or phrases and match whole words only. A trailing ``*`` makes the last word a prefix match.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        patterns = defaultdict(list)
        for term_id, term in [
            *enumerate(terms),
            *((_EXCEPTION, phrase) for phrase in exceptions),
        ]:
            patterns[_fold_confusables(_build_term_pattern(term))].append(
                (term_id, _build_term_pattern(term))
            )
        self.automaton = ahocorasick.Automaton()
        for skeleton, candidates in patterns.items():
            self.automaton.add_word(skeleton, candidates)
        self.automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return match counts by term index, excluding matches inside exception phrases, and the total word count."""
        words = fold(text)
        normalized = f" {' '.join(words)} "
        hits, exceptions = [], []
        for end, candidates in (
            self.automaton.iter(_fold_confusables(normalized))
            if len(self.automaton)
            else ()
        ):
            for term_id, pattern in candidates:
                start = end + 1 - len(pattern)
                matched = normalized[start : end + 1]
                if matched == pattern or all(
                    char in (expected, "1")
                    for char, expected in zip(matched, pattern, strict=True)
                ):
                    (exceptions if term_id == _EXCEPTION else hits).append(
                        (start, normalized.index(" ", end), term_id)
                    )
        exceptions.sort()
        starts = [start for start, _, _ in exceptions]
        max_stops = [0, *accumulate((stop for _, stop, _ in exceptions), max)]
        return Counter(
            term_id
            for start, stop, term_id in hits
            if stop > max_stops[bisect_right(starts, start)]
        ), len(words)
