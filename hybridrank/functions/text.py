"""Tokens of free text, built from Spark's regular-expression functions.

A token is a maximal run of letters and digits, possibly joined by the marks
``- . / '`` where each mark stands between two letters or digits.  A trailing
clitic is cut off; a token that still holds a mark is dropped whole, so
``sci-fi`` and ``3.5`` vanish and ``hero's`` leaves ``hero``.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[-./'][\p{L}\p{N}]+)*"
# Trailing clitics split off by the tokeniser, in any letter case: 's 're 've 'll 'd 'm n't
CLITIC_PATTERN = r"(?i)(?:'(?:s|re|ve|ll|d|m)|n't)$"
PLAIN_WORD = r"^[\p{L}\p{N}]+$"


@lru_cache(maxsize=4)
def _default_stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def default_stop_words(spark: SparkSession | None = None, language: str = "english") -> list[str]:
    """Spark's built-in stop list (181 words for English)."""
    return list(_default_stop_words(language))


def clean_tokens(text: Column, stop_words: list[str]) -> Column:
    """array<string>: plain word tokens of ``text``, case kept, stop words removed."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else F.array().cast("array<string>")
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    cut = F.transform(raw, lambda t: F.regexp_replace(t, CLITIC_PATTERN, ""))
    return F.filter(cut, lambda t: t.rlike(PLAIN_WORD) & ~F.array_contains(stops, F.lower(t)))


def clean_text(text: Column, stop_words: list[str]) -> Column:
    """The kept tokens joined by one space; null or empty text gives ''."""
    return F.array_join(clean_tokens(text, stop_words), " ")


def terms(cleaned: Column, stop_words: list[str], min_length: int = 2) -> Column:
    """array<string>: lower-case terms of cleaned text, at least ``min_length`` long, not stop words."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]) if stop_words else F.array().cast("array<string>")
    words = F.split(F.lower(cleaned), " ")
    return F.filter(words, lambda t: (F.char_length(t) >= min_length) & ~F.array_contains(stops, t))
