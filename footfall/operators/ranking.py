"""Top-k selection, over a whole table or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group, sorted by ``order_by``, with a 1-based ``position``.

    Each input partition is limited to ``k`` rows per group before the final shuffle, so large
    groups do not cause skew. Spark does this automatically up to ``windowGroupLimitThreshold``;
    a larger ``k`` requires an extra shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = F.row_number().over(
            Window.partitionBy(*by, "_origin").orderBy(*order_by)
        )
        ranked = df.withColumn("_origin", F.spark_partition_id()).withColumn(
            "_place", local_rank
        )
        df = ranked.filter(F.col("_place") <= k).drop("_origin", "_place")
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    return df.select(*by, position.alias("position"), *other_cols).filter(
        F.col("position") <= k
    )
