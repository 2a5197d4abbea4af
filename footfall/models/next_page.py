"""A next-page model with Dirichlet smoothing towards overall popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import navigation
from footfall.operators.ranking import top_k
from footfall.runtime import materialize, materialize_and_measure


def evaluate_smoothing(edges: DataFrame, alphas: Sequence[int]) -> DataFrame:
    """Compute the log loss of each ``alpha`` on the latest month, training on all earlier months.

    ``P(b | a) = (n(a, b) + alpha * popularity(b)) / (n(a) + alpha)``, where a page's popularity is
    its share of all arrivals with add-one smoothing.
    """
    is_test = F.col("dump_month") == edges.agg(F.max("dump_month")).scalar()
    pairs = materialize(
        edges.filter(navigation.is_between_pages() & (F.col("n") > 0))
        .select(
            "prev",
            "curr",
            "n",
            F.when(is_test, F.col("n")).otherwise(0).alias("tested"),
        )
        .groupBy("prev", "curr")
        .agg(
            F.sum(F.col("n") - F.col("tested")).alias("seen"),
            F.sum("tested").alias("tested"),
        )
    )
    train_count = F.col("seen")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(
        F.lit(2), F.col("prev"), train_count, zero, F.col("curr"), zero, train_count
    )
    pages, (smoothed_total,) = materialize_and_measure(
        pairs.select(endpoints.alias("page", "departures", "arrivals"))
        .groupBy("page")
        .agg(
            F.sum("departures").alias("departures"),
            (F.sum("arrivals") + 1).alias("arrivals"),
        ),
        F.sum("arrivals"),
    )
    popularity = F.col("arrivals") / F.lit(smoothed_total)

    def score_alpha(alpha: int) -> Column:
        probability = (train_count + popularity * alpha) / (F.col("departures") + alpha)
        return F.struct(
            F.lit(alpha).alias("alpha"),
            F.sum("tested").alias("test_transitions"),
            (-F.sum(F.col("tested") * F.ln(probability)) / F.sum("tested")).alias(
                "log_loss"
            ),
        )

    losses = (
        pairs.filter(F.col("tested") > 0)
        .join(pages.select(F.col("page").alias("prev"), "departures"), "prev")
        .join(pages.select(F.col("page").alias("curr"), "arrivals"), "curr")
        .agg(F.array(*map(score_alpha, alphas)).alias("scores"))
        .select(F.inline("scores"))
        .filter(F.col("test_transitions").isNotNull())
    )
    ranked = top_k(losses, len(alphas), [F.round("log_loss", 9), "alpha"])
    return ranked.select(*losses.columns, (F.col("position") == 1).alias("best"))
