"""Small general-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(col: Column) -> Column:
    """Block filter pushdown past an expensive expression so that it is not evaluated repeatedly."""
    return F.explode(F.array(col))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(col))
