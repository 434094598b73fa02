"""Column expressions for cleaning free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace, plus the separators U+001C to U+001F. Spark's trim() removes only U+0020.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison of emails, companies and tools."""
    return F.lower(strip(text))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the pattern matches the entire text. Unlike ``$``, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_words(text: Column | str) -> Column:
    """Extract lowercased alphanumeric words in order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
