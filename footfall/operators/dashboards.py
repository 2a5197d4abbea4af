"""Navigation and session dashboards in long format: ``section``, ``position``, label and amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import funnels, navigation, session_reports
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_k
from footfall.runtime import materialize

DEFAULT_FUNNEL_STEPS = 3
_TOP_N_PAGES = 15
_DUMP_KEY = ["source_file"]


def build_navigation_dashboard(
    edges: DataFrame, steps: Sequence[str] | None = None
) -> DataFrame:
    """Build totals, top entries, drop-offs and transitions, and one funnel per ``source_file``.

    If ``steps`` is omitted, each dump's funnel uses its three most visited names. A single
    aggregation by name feeds all sections except the two based on ``(prev, curr)`` pairs.
    """
    traffic = materialize(_aggregate_traffic_by_name(edges))
    overview = traffic.groupBy(*_DUMP_KEY).agg(
        F.sum("edges").alias("edges"),
        F.count(F.when(F.col("visits").isNotNull(), F.col("label"))).alias("pages"),
        F.count(F.when(F.col("refers"), F.col("label"))).alias("referrers"),
        F.sum("visits").alias("transitions"),
    )
    dumps = materialize(_with_funnel_steps(overview, traffic, steps))
    pairs = funnels.explode_step_pairs(dumps.select(*_DUMP_KEY, "steps"))
    funnel_edges = edges.join(pairs, [*_DUMP_KEY, "prev", "curr"], "left_semi")
    funnel = funnels.count_step_transitions(pairs, funnel_edges, _DUMP_KEY)
    completions = (
        union_by_name(dumps.select(*_DUMP_KEY), funnel)
        .groupBy(*_DUMP_KEY)
        .agg(
            F.lit(1).alias("position"),
            F.zeroifnull(F.min("transitions")).alias("amount"),
        )
    )
    sections = {
        "overview": _unpivot_metrics(
            dumps, ["edges", "pages", "referrers", "transitions"], _DUMP_KEY
        ),
        "entry": _get_top_names(traffic, "entries", _TOP_N_PAGES),
        "dropoff": _get_top_names(traffic, "exits", _TOP_N_PAGES),
        "transition": navigation.top_transitions(
            edges, by=_DUMP_KEY
        ).withColumnsRenamed({"prev": "label", "curr": "target", "n": "amount"}),
        "funnel": funnel.withColumnsRenamed(
            {
                "step": "position",
                "prev": "label",
                "curr": "target",
                "transitions": "amount",
            }
        ),
        "completions": completions,
    }
    return _union_sections(sections).select(
        *_DUMP_KEY, "section", "position", "label", "target", "amount"
    )


def _aggregate_traffic_by_name(edges: DataFrame) -> DataFrame:
    prev = F.col("prev")
    curr = F.col("curr")
    n = F.col("n")
    is_target = F.col("end") == 1
    endpoints = edges.select(
        "*", F.posexplode(F.array(prev, curr)).alias("end", "label")
    )
    return endpoints.groupBy(*_DUMP_KEY, "label").agg(
        F.count_if(is_target).alias("edges"),
        F.bool_or(~is_target).alias("refers"),
        F.sum(F.when(is_target, n)).alias("visits"),
        F.sum(F.when(is_target & prev.isin(*navigation.ENTRY_MARKERS), n)).alias(
            "entries"
        ),
        F.sum(F.when(~is_target & (curr == navigation.EXIT_MARKER), n)).alias("exits"),
    )


def _get_top_names(traffic: DataFrame, metric: str, k: int) -> DataFrame:
    amounts = traffic.select(
        *_DUMP_KEY, "label", F.col(metric).alias("amount")
    ).dropna()
    return top_k(amounts, k, [F.desc("amount"), "label"], _DUMP_KEY)


def _with_funnel_steps(
    dumps: DataFrame, traffic: DataFrame, steps: Sequence[str] | None
) -> DataFrame:
    if steps is not None:
        return dumps.withColumn("steps", F.lit(list(steps)).cast("array<string>"))
    ranked_names = F.array_sort(F.collect_list(F.struct("position", "label")))["label"]
    most_visited = _get_top_names(traffic, "visits", DEFAULT_FUNNEL_STEPS)
    return dumps.join(
        most_visited.groupBy(*_DUMP_KEY).agg(ranked_names.alias("steps")),
        _DUMP_KEY,
        "left",
    )


def build_session_dashboard(sessions: DataFrame) -> DataFrame:
    """Build the summary totals, gap-filled hourly trend and top projects for the given sessions."""
    totals = session_reports.compute_totals(sessions).toDF(
        "sessions", "events", "views", "bytes"
    )
    trend = session_reports.compute_hourly_trend(sessions).select(
        F.row_number().over(Window.orderBy("hour_start")).alias("position"),
        times.format_hour("hour_start").alias("label"),
        F.col("total_events").alias("amount"),
    )
    sections = {
        "summary": _unpivot_metrics(totals, totals.columns),
        "trend": trend,
        "project": session_reports.top_projects(sessions).toDF(
            "position", "label", "amount"
        ),
    }
    return _union_sections(sections).select("section", "position", "label", "amount")


def _unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    def metric_struct(position: int, name: str) -> Column:
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("label"),
            F.col(name).alias("amount"),
        )

    return df.select(
        *by,
        F.inline(F.array(*(metric_struct(*entry) for entry in enumerate(metrics, 1)))),
    )


def _union_sections(sections: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.withColumn("section", F.lit(name)) for name, df in sections.items())
    )
