"""Connected components over numeric node IDs, for graphs made up mostly of small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import tasks
from footfall.operators.joins import lookup


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    In each iteration, a node selects its smallest neighbour as its parent and shortcuts to its
    grandparent. Its other edges are rewired to the parents of their endpoints (Liu and Tarjan,
    2019). Pointer jumping flattens the trees, so even a path graph converges in a polylogarithmic
    number of iterations.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges, changed = edges.filter("node != root"), True
    while changed:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = lookup(
            lookup(edges, parents, ["node"]), parents.toDF("root", "above"), ["root"]
        )
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("above", "root")
        edges = (
            with_parents.filter(new_src != new_dst)
            .groupBy(F.greatest(new_src, new_dst), F.least(new_src, new_dst))
            .agg(F.max((new_src != F.col("node")) | (new_dst != F.col("root"))))
            .toDF("node", "root", "moved")
        )
        edges, (changed,) = tasks.checkpoint_with_metrics(edges, F.count_if("moved"))
        edges = edges.drop("moved")
    return edges


def with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, using the output of :func:`find_component_roots`."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
