"""Text tokenization and pattern matching.

Java's ``\\w`` and ``\\s`` match only ASCII, so the patterns use explicit Unicode character classes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens for word counts.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# TF-IDF terms: words of two or more characters.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Lexicon tokens: words that may contain apostrophes and hyphens.
TOKEN_PATTERN = r"[\p{L}\p{N}_'-]+"
# Keyword candidates: runs of two or more non-digit, non-whitespace characters, including punctuation.
KEYWORD_CANDIDATE_PATTERN = r"[^0-9\p{IsWhite_Space}]{2,}"
# A single non-word, non-whitespace character.
SPECIAL_CHARACTER_PATTERN = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order of appearance, or null for null text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokenize(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lowercase and tokenize ``text``, preserving token order and duplicates."""
    return matches(F.lower(text), pattern)


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return 1 if the regex matches anywhere in ``text``, otherwise 0 (including for null text)."""
    return F.when(text.rlike(pattern), 1).otherwise(0)
