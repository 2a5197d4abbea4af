"""Column expressions for whitespace handling, integer parsing and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. There is no whitespace above U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_on_whitespace(trimmed_text: Column) -> Column:
    """Split a trimmed, non-empty string on runs of whitespace."""
    return F.split(trimmed_text, r"(?U)[\s\x1c-\x1f]+")


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer.

    Returns null on invalid input or overflow. Whitespace is not trimmed.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
