"""Column expressions for normalizing and tokenizing names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; there are none above U+3000.
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# Maps accented lowercase Latin letters to their base letters under NFD decomposition.
_UNACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def name_key(text: Column | str) -> Column:
    """Return a trimmed, lowercase key for comparing names, or null if the name is blank."""
    return F.lower(trim_to_null(text))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name, remove accents and punctuation, and separate words with single spaces."""
    unaccented = F.translate(
        F.lower(text), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def words(normalized_name: Column | str) -> Column:
    """Split a normalized name into its distinct words."""
    return F.array_distinct(F.split(normalized_name, " "))


def char_ngrams(text: Column, size: int) -> Column:
    """Return all n-grams of ``size`` code points, in order and including duplicates."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
