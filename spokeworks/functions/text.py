"""Helpers for splitting strings and normalizing them for comparison."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No code point at or above this limit has a canonical decomposition.
_DECOMPOSABLE_CODE_POINT_LIMIT = 0x30000
# Hangul syllables are indexed by their 19 initial consonants, 21 vowels and 27 optional final consonants.
_HANGUL_SYLLABLE_PATTERN = "[\uac00-\ud7a3]"
_HANGUL_SYLLABLE_BASE = 0xAC00
_HANGUL_INITIALS = [chr(0x1100 + index) for index in range(19)]
_HANGUL_VOWELS = [chr(0x1161 + index) for index in range(21)]
_HANGUL_FINALS = ["", *(chr(0x11A8 + index) for index in range(27))]


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return of a CRLF line ending, preserving any other carriage returns."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_non_empty(text: Column) -> Column:
    """Return whether a string is non-empty. Null input yields false rather than null."""
    return text.isNotNull() & (text != "")


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def literal_pattern(separator: str) -> str:
    """Escape ``separator`` for use as a literal in a regular expression."""
    if not separator:
        raise ValueError("the separator is empty")
    return "".join(
        "\\" + char if char in string.punctuation else char for char in separator
    )


def drop_trailing_empty(fields: Column) -> Column:
    """Drop trailing empty strings from an array, preserving leading and interior ones."""
    non_empty_positions = F.transform(
        fields, lambda field, index: F.when(field != "", index + 1).otherwise(0)
    )
    return F.slice(fields, 1, F.array_max(non_empty_positions))


def fold_ascii_case(text: Column) -> Column:
    """Trim trailing spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.rtrim(text), string.ascii_uppercase, string.ascii_lowercase)


def collation_key(text: Column) -> Column:
    """Build a grouping and join key that ignores case, accents and trailing spaces.

    The key is the lowercased canonical decomposition (NFD) without combining marks or trailing spaces. Spark's
    ``UNICODE_CI_AI_RTRIM`` collation is similar, but distinguishes letters such as the Cyrillic short i from their
    base letter and is evaluated on every comparison in a sort. This key is a plain string computed once per row.
    """
    composed_chars, base_chars = _build_base_character_mapping()
    unaccented = F.regexp_replace(
        F.translate(_decompose_hangul(text), composed_chars, base_chars), r"\p{M}+", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(F.rtrim(F.when(is_ascii, text).otherwise(unaccented)))


def _decompose_hangul(text: Column) -> Column:
    def decompose_syllable(char: Column) -> Column:
        index = F.ascii(char) - _HANGUL_SYLLABLE_BASE
        parts = []
        for jamo in (_HANGUL_FINALS, _HANGUL_VOWELS, _HANGUL_INITIALS):
            parts.insert(
                0,
                F.split_part(F.lit(",".join(jamo)), F.lit(","), index % len(jamo) + 1),
            )
            index = (index / len(jamo)).cast("int")
        return F.when(char.rlike(_HANGUL_SYLLABLE_PATTERN), F.concat(*parts)).otherwise(
            char
        )

    decomposed = F.array_join(F.transform(F.split(text, ""), decompose_syllable), "")
    return F.when(text.rlike(_HANGUL_SYLLABLE_PATTERN), decomposed).otherwise(text)


@cache
def _build_base_character_mapping() -> tuple[str, str]:
    """Build the ``translate`` mapping for characters that decompose into one other base character plus any marks."""
    base_by_char = {}
    for char in map(chr, range(_DECOMPOSABLE_CODE_POINT_LIMIT)):
        base, *marks = unicodedata.normalize("NFD", char)
        if base != char and all(
            unicodedata.category(mark).startswith("M") for mark in marks
        ):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
