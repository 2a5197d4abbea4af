"""Funnels estimated from aggregated navigation counts.

Dumps do not track individual users, so a funnel's completions are the minimum transition count
across its consecutive step pairs: an upper bound on the users who completed it. Funnels are rows
with a ``funnel_id`` and an array of ``steps``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators import navigation
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.ranking import top_k
from footfall.runtime import materialize


def explode_step_pairs(funnels: DataFrame) -> DataFrame:
    """Return one row per consecutive step pair, with a 1-based ``step``, ``prev`` and ``curr``."""
    pair_count = F.array_size("steps") - 1
    step_pairs = F.arrays_zip(
        F.slice("steps", 1, pair_count).alias("prev"),
        F.slice("steps", 2, pair_count).alias("curr"),
    )
    other_columns = [name for name in funnels.columns if name != "steps"]
    return (
        funnels.filter(pair_count > 0)
        .select(*other_columns, F.posexplode(step_pairs).alias("index", "pair"))
        .select(
            *other_columns, (F.col("index") + 1).alias("step"), "pair.prev", "pair.curr"
        )
    )


def count_step_transitions(
    pairs: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``transitions`` count to each pair, using 0 if it has no traffic or a null step."""
    join_keys = [*by, "prev", "curr"]
    totals = edges.groupBy(*join_keys).agg(F.sum("n").alias("transitions"))
    return lookup(pairs, totals, join_keys).fillna(0, ["transitions"])


def compute_step_counts(funnels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each funnel step with its transition count and the funnel's completions.

    Each window partition holds only the steps of one input row.
    """
    return count_step_transitions(explode_step_pairs(funnels), edges).select(
        "funnel_id",
        "step",
        F.col("prev").alias("from_page"),
        F.col("curr").alias("to_page"),
        "transitions",
        F.min("transitions").over(Window.partitionBy("funnel_id")).alias("completions"),
    )


def evaluate_funnels(funnels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per funnel with its completions, first bottleneck step and status."""
    bottlenecks = (
        count_step_transitions(explode_step_pairs(funnels), edges)
        .groupBy("funnel_id")
        .agg(F.min(F.struct("transitions", "step")).alias("narrowest"))
    )
    completions = F.col("narrowest.transitions")
    status = F.when(completions.isNull(), "too_short").when(
        completions == 0, "no_traffic"
    )
    funnel_sizes = funnels.select(
        "funnel_id", F.zeroifnull(F.array_size("steps")).alias("step_count")
    )
    return funnel_sizes.join(bottlenecks, "funnel_id", "left").select(
        "funnel_id",
        "step_count",
        F.zeroifnull(completions).alias("completions"),
        F.col("narrowest.step").alias("bottleneck_step"),
        status.otherwise("ok").alias("status"),
    )


def summarize_step_counts(funnels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each funnel's first, last and minimum transition count and its zero-traffic pair count.

    Funnels with fewer than two steps are omitted.
    """
    return (
        count_step_transitions(explode_step_pairs(funnels), edges)
        .groupBy("funnel_id")
        .agg(
            F.min_by("transitions", "step").alias("first_transitions"),
            F.max_by("transitions", "step").alias("last_transitions"),
            F.min("transitions").alias("completions"),
            F.count_if(F.col("transitions") == 0).cast("int").alias("empty_pairs"),
        )
    )


def compute_monthly_dropoffs(funnels: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute entries, completions, drop-offs and conversion rate per funnel and month."""
    months = F.lit(navigation.list_dump_months(edges)).cast("array<date>")
    pairs = explode_step_pairs(funnels).withColumn("dump_month", F.explode(months))
    completions = F.col("completions")
    prev_completions = F.lag(completions).over(
        Window.partitionBy("funnel_id").orderBy("dump_month")
    )
    return (
        count_step_transitions(pairs, edges, ["dump_month"])
        .groupBy("funnel_id", "dump_month")
        .agg(
            F.max(F.when(F.col("step") == 1, F.col("transitions"))).alias("entered"),
            F.min("transitions").alias("completions"),
        )
        .withColumns(
            {
                "dropoffs": F.col("entered") - completions,
                "conversion": F.try_divide(completions, "entered"),
                "completions_change": completions - prev_completions,
            }
        )
    )


def find_top_three_step_funnels(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` funnels by completions among all paths of three distinct pages.

    Joining a hub page's inbound and outbound links would be quadratic. However, a link's best funnel
    continues along one of its target's top two outbound links (one may return to the first page),
    and the top ``k`` funnels must start with the ``k`` links whose best funnel ranks highest. Only
    those candidates are joined to all outbound links, and the result is exact.
    """
    links = materialize(navigation.links(edges))
    first_hops = links.toDF("first_page", "second_page", "first_transitions")
    second_hops = links.toDF("second_page", "third_page", "second_transitions")

    is_top_link = F.col("position") == 1
    top_outbound = (
        top_k(
            second_hops,
            2,
            [F.desc("second_transitions"), "third_page"],
            ["second_page"],
        )
        .groupBy("second_page")
        .agg(
            F.max(F.when(is_top_link, F.col("third_page"))).alias("best_page"),
            F.max("second_transitions").alias("best"),
            F.max(F.when(~is_top_link, F.col("second_transitions"))).alias("next_best"),
        )
    )
    is_cycle = F.col("best_page") == F.col("first_page")
    outbound_count = F.when(is_cycle, F.col("next_best")).otherwise(F.col("best"))
    candidate_hops = (
        lookup(first_hops, top_outbound, ["second_page"], "inner")
        .filter(outbound_count.isNotNull())
        .orderBy(
            F.least("first_transitions", outbound_count).desc(),
            "first_page",
            "second_page",
        )
        .limit(k)
        .select(*first_hops.columns)
    )

    step_columns = ["first_page", "second_page", "third_page"]
    count_columns = ["first_transitions", "second_transitions"]
    candidate_funnels = (
        second_hops.join(candidate_hops, "second_page")
        .filter(F.col("first_page") != F.col("third_page"))
        .select(
            *step_columns, *count_columns, F.least(*count_columns).alias("completions")
        )
    )
    return top_k(candidate_funnels, k, [F.desc("completions"), *step_columns])


def find_unknown_steps(funnels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return saved steps that appear in no edge, with the count and first ID of affected funnels.

    ``suggestion`` is the highest-traffic known name that matches after lowercasing, trimming and
    replacing spaces with underscores, or null if there is none.
    """

    def normalize_name(column: str) -> Column:
        return F.lower(F.replace(F.trim(column), F.lit(" "), F.lit("_"))).alias(
            "folded"
        )

    funnel_steps = funnels.select(
        F.explode(F.array_distinct("steps")).alias("step"), "funnel_id"
    )
    endpoints = edges.select(F.explode(F.array("prev", "curr")).alias("step"), "n")
    name_stats = materialize(
        union_by_name(funnel_steps, endpoints)
        .filter(F.col("step").isNotNull())
        .groupBy("step")
        .agg(
            F.count("funnel_id").alias("funnels"),
            F.min("funnel_id").alias("first_funnel_id"),
            F.sum("n").alias("traffic"),
        )
        .select("*", normalize_name("step"))
    )
    is_known = F.col("traffic").isNotNull()
    top_name = F.min(F.struct(-F.col("traffic"), "step"))["step"].alias("suggestion")
    suggestions = name_stats.filter(is_known).groupBy("folded").agg(top_name)
    return lookup(name_stats.filter(~is_known), suggestions, ["folded"]).drop(
        "folded", "traffic"
    )
