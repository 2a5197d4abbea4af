"""Page embeddings by iterated random projection (after Chen et al., "FastRP", CIKM 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import prevent_filter_pushdown
from footfall.graph.propagation import to_bidirectional_arcs, network
from footfall.operators.joins import union_by_name
from footfall.runtime import materialize_and_measure

# Self-loop weight, relative to a page's total edge weight. Prevents oscillation on chains.
_INERTIA = 0.3


def compute_page_embeddings(
    links: DataFrame, dimensions: int = 32, hops: int = 10, seed: int = 0
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` per linked ``page``. Dot products measure similarity.

    Each page starts with a random vector, which every hop replaces with the weighted mean of its
    neighbours' vectors. The result is a random projection of the page's random-walk distribution
    after ``hops`` steps, so pages with overlapping walks get similar embeddings. Traffic is
    log-scaled and vectors are mean-centred so that common hubs do not make all pages look similar.
    """
    arcs = to_bidirectional_arcs(
        links.select("prev", "curr", F.log1p("weight").alias("weight"))
    )
    self_loops = arcs.groupBy("src").agg((F.sum("weight") * _INERTIA).alias("weight"))

    dim_cols = [f"x{index}" for index in range(dimensions)]
    random_init_exprs = [
        f"xxhash64({seed:d}, '{x}', src) / {2.0**63} AS {x}" for x in dim_cols
    ]
    weighted_means = [
        F.expr(f"sum({x} * weight) / sum(weight) AS {x}") for x in dim_cols
    ]
    with network(
        union_by_name(arcs, self_loops.withColumn("dst", F.col("src")))
    ) as graph:
        pages = graph.arcs.filter(F.col("src") == F.col("dst"))
        vectors = pages.selectExpr("src AS node", *random_init_exprs)
        for _ in range(hops):
            vectors = graph.gather(vectors, *weighted_means)
        vectors, (centroid,) = materialize_and_measure(
            vectors, F.array(*map(F.avg, dim_cols))
        )

    centred = F.zip_with(
        F.array(*dim_cols), F.lit(list(centroid)), lambda x, mean: x - mean
    )
    l2_norm = F.sqrt(F.aggregate("offset", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform(
        "offset", lambda x: F.zeroifnull(F.try_divide(x, "length")).cast("float")
    )
    return (
        vectors.select(F.col("node").alias("page"), centred.alias("offset"))
        .withColumn("length", prevent_filter_pushdown(l2_norm))
        .select("page", normalized.alias("embedding"))
    )
