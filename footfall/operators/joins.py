"""Join and union helpers shared across operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a table aggregated by those keys.

    Adaptive query execution splits skewed partitions only when both sides come directly from a
    shuffle, but a plain join would reuse the aggregate's partitioning. Adding a hash of the keys to
    the join keys forces a new shuffle of that side. It costs nothing when Spark broadcasts the table.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(totals.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
