"""Running aggregates over ordered groups of any size.

A plain window would sort a whole file or topic partition in one task. Instead, each group is split
into blocks of consecutive positions. One window runs within each block, and a second runs over one
summary row per block to compute the prefix aggregate of all preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.runtime import materialize

BLOCK_BITS = 16


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null if the window has no non-null values."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null if the window has no non-null values."""
    return RunningAggregate(value, F.min, F.least)


def block_id(position: Column | str) -> Column:
    """Return the block ID of an integer position. Each block spans ``2 ** BLOCK_BITS`` positions."""
    return F.shiftright(position, BLOCK_BITS)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    position: Column | str,
    aggs: Mapping[str, RunningAggregate],
    block: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in the same group.

    ``position`` is an integer that is unique within a group. Grouping keys must not be null. For a
    composite sort key, ``block`` supplies the leading part and ``position`` orders the rest. If
    ``row_count`` is given, large inputs are repartitioned to one task per ``2 ** BLOCK_BITS`` rows.
    """
    blocked_df = rows.withColumn(
        "_block", block_id(position) if block is None else block
    )
    prefixes = _compute_block_prefixes(blocked_df, by, aggs)
    num_partitions = math.ceil(row_count / 2**BLOCK_BITS)
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        blocked_df = blocked_df.repartition(num_partitions, *by, "_block")
    return _aggregate_within_blocks(blocked_df, prefixes, by, position, aggs)


def limit_per_group(
    rows: DataFrame,
    by: Sequence[str],
    position: Column | str,
    cap: int,
    counts: Column | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Keep each group's rows up to and including the ``cap``-th row that matches ``counts``.

    If the ``counts`` predicate is omitted, all rows match. The added ``counted_before`` column
    holds the number of preceding matches. Blocks beyond the cap are pruned before rows are sorted.
    """
    if cap <= 0:
        raise ValueError(
            f"A cap must be positive, not {cap}; leave it out to read everything"
        )
    aggs = {"counted_before": total(F.lit(1) if counts is None else counts.cast("int"))}
    blocked_df = rows.withColumn(
        "_block", block_id(position) if block is None else block
    )
    prefixes = materialize(
        _compute_block_prefixes(blocked_df, by, aggs).filter(
            F.col("counted_before") < cap
        )
    )
    numbered_df = _aggregate_within_blocks(blocked_df, prefixes, by, position, aggs)
    return numbered_df.filter(F.col("counted_before") < cap)


def _compute_block_prefixes(
    blocked_df: DataFrame, by: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    summaries = blocked_df.groupBy(*by, "_block").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.withColumns(
        {
            name: agg.merge(agg.aggregate(name).over(preceding_blocks), F.lit(None))
            for name, agg in aggs.items()
        }
    )


def _aggregate_within_blocks(
    blocked_df: DataFrame,
    prefixes: DataFrame,
    by: Sequence[str],
    position: Column | str,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    block_window = Window.partitionBy(*by, "_block").orderBy(position)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    merged = {
        name: agg.merge(F.col(name), agg.aggregate(agg.value).over(preceding_rows))
        for name, agg in aggs.items()
    }
    return blocked_df.join(prefixes, [*by, "_block"]).withColumns(merged).drop("_block")
