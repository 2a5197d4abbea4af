"""Reports over navigation edges, where ``n`` counts the transitions from ``prev`` to ``curr``.

``by`` lists the grouping columns that identify a dump, such as ``dump_month``. If omitted, all
edges are treated as one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.operators.ranking import top_k
from footfall.operators.running import limit_per_group
from footfall.runtime import materialize

# Sentinel values that dumps use for sources and destinations other than the site's pages.
ENTRY_MARKERS = ("other-search", "other-empty", "other-external", "other-internal")
EXIT_MARKER = "other-other"


def is_page(col_name: str) -> Column:
    """Return whether a column holds a page name rather than a marker or null."""
    return F.col(col_name).isNotNull() & ~F.col(col_name).isin(
        *ENTRY_MARKERS, EXIT_MARKER
    )


def is_between_pages() -> Column:
    """Return whether an edge connects two different pages."""
    return is_page("prev") & is_page("curr") & (F.col("prev") != F.col("curr"))


def pages(edges: DataFrame) -> DataFrame:
    """Return each distinct ``page`` that is the source or target of an edge."""
    endpoints = edges.select(F.explode(F.array("prev", "curr")).alias("page"))
    return endpoints.filter(is_page("page")).distinct()


def links(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate edges between different pages, keeping pairs with a positive total ``weight``."""
    return (
        edges.filter(is_between_pages())
        .groupBy("prev", "curr")
        .agg(F.sum("n").alias("weight"), *extra_aggs)
        .filter(F.col("weight") > 0)
    )


def list_dump_months(edges: DataFrame) -> list[date]:
    """Collect the distinct dump months, oldest first (only twelve values per year of history)."""
    return sorted(
        row.dump_month for row in edges.select("dump_month").distinct().collect()
    )


def summarize_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, distinct targets, distinct referrers and total transitions."""
    return edges.groupBy(*by).agg(F.count("*").alias("edges"), *_summary_metrics())


def summarize_edges_by_cap(
    edges: DataFrame, caps: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the first ``row_cap`` rows of each dump in ``edge_id`` order, for every cap."""
    return (
        limit_per_group(edges, by, "edge_id", max(caps))
        .withColumn("row_cap", F.explode(F.lit(list(caps))))
        .filter(F.col("counted_before") < F.col("row_cap"))
        .groupBy(*by, "row_cap")
        .agg(
            F.count("*").alias("edges"),
            F.max("edge_id").alias("last_edge_id"),
            *_summary_metrics(),
        )
    )


def _summary_metrics() -> list[Column]:
    return [
        F.count_distinct("curr").alias("pages"),
        F.count_distinct("prev").alias("referrers"),
        sum_or_zero("n").alias("transitions"),
    ]


def preview(edges: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows in file order, with their values unchanged."""
    return top_k(
        edges.select(*by, "edge_id", "prev", "curr", "type", "n"), k, ["edge_id"], by
    )


def top_entries(
    edges: DataFrame,
    k: int = 15,
    by: Sequence[str] = (),
    markers: Sequence[str] = ENTRY_MARKERS,
) -> DataFrame:
    """Return the landing pages with the most ``visits`` from outside the site."""
    return _top_by_traffic(
        edges.filter(F.col("prev").isin(*markers)), "curr", "visits", k, by
    )


def top_dropoffs(
    edges: DataFrame, k: int = 15, by: Sequence[str] = (), marker: str = EXIT_MARKER
) -> DataFrame:
    """Return the pages with the most ``exits`` from the site."""
    return _top_by_traffic(
        edges.filter(F.col("curr") == marker), "prev", "exits", k, by
    )


def top_inbound_pages(
    edges: DataFrame, k: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top targets by ``inbound`` traffic, including markers, as candidate steps."""
    return _top_by_traffic(edges, "curr", "inbound", k, by)


def _top_by_traffic(
    edges: DataFrame, key_col: str, metric: str, k: int, by: Sequence[str]
) -> DataFrame:
    totals = (
        edges.filter(F.col(key_col).isNotNull())
        .groupBy(*by, key_col)
        .agg(F.sum("n").alias(metric))
    )
    return top_k(totals, k, [F.desc(metric), key_col], by)


def top_transitions(edges: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows with the largest ``n``. Duplicate pairs are not aggregated."""
    transitions = edges.select(*by, "prev", "curr", "type", "n")
    return top_k(transitions, k, [F.desc("n"), "prev", "curr", "type"], by)


def top_next_pages(edges: DataFrame, k: int = 3) -> DataFrame:
    """Return each page's top outgoing links by weight, with their share of its link traffic."""
    outgoing = links(edges).toDF("page", "next_page", "transitions")
    totals = outgoing.groupBy("page").agg(F.sum("transitions").alias("outbound"))
    return (
        top_k(outgoing, k, [F.desc("transitions"), "next_page"], ["page"])
        .join(totals, "page")
        .withColumn("share", F.col("transitions") / F.col("outbound"))
        .drop("outbound")
    )


def compute_traffic_balance(edges: DataFrame) -> DataFrame:
    """Compute each page's inbound traffic by source, outbound traffic, exits and exit rate."""
    prev, curr = F.col("prev"), F.col("curr")
    inbound_flow = (
        F.when(
            prev.isin(*ENTRY_MARKERS), F.replace(prev, F.lit("other-"), F.lit("from_"))
        )
        .when(is_page("prev"), "from_pages")
        .otherwise("from_unknown")
    )
    outbound_flow = F.when(is_page("curr"), "to_pages").when(
        curr == EXIT_MARKER, "exits"
    )
    endpoints = F.array(
        F.struct(curr.alias("page"), inbound_flow.alias("flow")),
        F.struct(prev.alias("page"), outbound_flow.alias("flow")),
    )
    entry_flows = [marker.replace("other-", "from_") for marker in ENTRY_MARKERS]
    flows = [*entry_flows, "from_pages", "from_unknown", "to_pages", "exits"]
    return (
        edges.select(F.inline(endpoints), "n")
        .filter(is_page("page"))
        .groupBy("page")
        .agg(
            *(
                F.sum(F.when(F.col("flow") == f, F.col("n")).otherwise(0)).alias(f)
                for f in flows
            )
        )
        .withColumn(
            "exit_rate", F.try_divide("exits", F.col("exits") + F.col("to_pages"))
        )
    )


def _change_type() -> Column:
    before = F.col("n_before")
    after = F.col("n_after")
    return (
        F.when(before.isNull(), "new")
        .when(after.isNull(), "gone")
        .when(after > before, "up")
        .when(after < before, "down")
    )


def summarize_by_month(edges: DataFrame) -> DataFrame:
    """Compute totals, first and top page, and changed pair counts per ``site`` and month.

    Changes are relative to the site's previous dump; the counts are null if there is none.
    """
    dump_key = ["site", "dump_month"]
    month_window = Window.partitionBy("site").orderBy("dump_month")
    traffic_sort_key = F.when(
        F.col("curr").isNotNull(), F.struct(F.bitwise_not("n"), "curr")
    )
    dumps = materialize(
        edges.groupBy(*dump_key, "curr")
        .agg(
            F.count("*").alias("edges"),
            F.sum("n").alias("n"),
            F.min("edge_id").alias("first"),
        )
        .groupBy(*dump_key)
        .agg(
            F.sum("edges").alias("edges"),
            F.sum("n").alias("transitions"),
            F.min(F.struct("first", "curr"))["curr"].alias("first_curr"),
            F.min(traffic_sort_key)["curr"].alias("top_candidate"),
        )
        .withColumn("previous_month", F.lag("dump_month").over(month_window))
        .withColumn("next_month", F.lead("dump_month").over(month_window))
    )
    n = F.col("n")
    null_bigint = F.lit(None).cast("bigint")
    has_previous = F.col("previous_month").isNotNull()
    comparison_month = F.when(has_previous, F.col("dump_month"))
    stacked_counts = F.stack(
        F.lit(2), comparison_month, null_bigint, n, F.col("next_month"), n, null_bigint
    )
    change_conditions = {
        f"{name}_pairs": _change_type() == name
        for name in ("new", "gone", "up", "down")
    }
    changes = (
        edges.dropna(subset=["prev", "curr"])
        .join(dumps, dump_key)
        .select(
            "site",
            stacked_counts.alias("dump_month", "n_before", "n_after"),
            "prev",
            "curr",
        )
        .filter(F.col("dump_month").isNotNull())
        .groupBy(*dump_key, "prev", "curr")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .groupBy(*dump_key)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    counts = {
        name: F.when(has_previous, F.zeroifnull(name)) for name in change_conditions
    }
    return dumps.drop("next_month").join(changes, dump_key, "left").withColumns(counts)


def top_monthly_changes(edges: DataFrame, k: int = 25) -> DataFrame:
    """Return the top added, removed, increased and decreased pairs between consecutive dumps.

    Each edge counts as "after" in its own month and as "before" in the next, so that a single
    aggregation compares all months.
    """
    months = list_dump_months(edges)
    from_months, to_months = (
        F.lit(part).cast("array<date>") for part in (months[:-1], months[1:])
    )
    next_month = F.try_element_at(
        F.map_from_arrays(from_months, to_months), "dump_month"
    )
    n = F.col("n")
    null_bigint = F.lit(None).cast("bigint")
    stacked_counts = F.stack(
        F.lit(2), F.col("dump_month"), null_bigint, n, next_month, n, null_bigint
    )
    before = F.col("n_before")
    after = F.col("n_after")
    changes = (
        edges.dropna(subset=["prev", "curr"])
        .select(
            stacked_counts.alias("dump_month", "n_before", "n_after"), "prev", "curr"
        )
        .filter(F.array_contains(to_months, F.col("dump_month")))
        .groupBy("dump_month", "prev", "curr")
        .agg(F.sum(before).alias("n_before"), F.sum(after).alias("n_after"))
        .withColumn("movement", _change_type())
        .filter(F.col("movement").isNotNull())
        .fillna(0, ["n_before", "n_after"])
    )
    by = ["dump_month", "movement"]
    pair_counts = changes.groupBy(*by).agg(F.count("*").alias("movement_pairs"))
    return top_k(changes, k, [F.abs(after - before).desc(), "prev", "curr"], by).join(
        pair_counts, by
    )


def weighted_sample(
    edges: DataFrame, threshold: int = 5000, seed: int = 0
) -> DataFrame:
    """Sample rows with probability ``n / threshold``; sums of ``scaled_n`` estimate sums of ``n``.

    Sampling hashes ``edge_id``, so it is deterministic across retries and independent of row order.
    """
    hash_bucket = F.pmod(F.xxhash64("edge_id", F.lit(seed)), F.lit(threshold))
    return edges.filter(hash_bucket < F.col("n")).withColumn(
        "scaled_n", F.greatest("n", F.lit(threshold))
    )
