"""Scalability of query plans on large, skewed data, verified on small inputs."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.graph.propagation import inboxes, network, add_self_loops
from footfall.operators import running, series, sessions, spans
from footfall.operators.joins import lookup
from footfall.operators.ranking import top_k
from footfall.plans import funnels, navigation
from footfall.plans.catalog import discover_queries
from footfall.plans.sessions import recent_sessions
from footfall.runtime import settings
from tests.comparison import assert_rows, collect_sorted_rows
from tests.plans import NO_BROADCAST_CONF, assert_plans_scale, get_query_plan


@pytest.mark.parametrize("name", discover_queries())
def test_plans_require_no_python_udf_cross_join_or_broadcast(spark, odd_dir, name):
    assert_plans_scale(spark, discover_queries()[name], odd_dir)


def test_rankings_push_down_filters_and_limit_before_shuffle(spark, odd_dir):
    entry_pages_plan = get_query_plan(navigation.top_entry_pages(spark, odd_dir))
    assert "PushedFilters: [In(prev" in entry_pages_plan
    assert (
        "ReadSchema: struct<dump_month:date,prev:string,curr:string,n:bigint>"
        in entry_pages_plan
    )
    assert "row_number(), 15, Partial" in entry_pages_plan

    recent_sessions_plan = get_query_plan(recent_sessions(spark, odd_dir))
    assert "GreaterThanOrEqual(session_start" in recent_sessions_plan
    assert "Exchange" not in recent_sessions_plan


def test_funnels_share_single_edge_scan(spark, odd_dir):
    assert (
        get_query_plan(funnels.funnel_step_counts(spark, odd_dir)).count(
            "nav_edges.parquet"
        )
        == 1
    )


def test_lookup_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_hot_project_is_preaggregated_to_one_span_per_gap_interval(spark):
    events_df = spark.range(360_000).selectExpr(
        "'en' AS project",
        "timestamp_millis(id * 10) AS event_ts",
        "1 AS views",
        "0 AS bytes",
    )
    event_spans_df = sessions.with_event_spans(events_df, sessions.GAP)
    partial_spans_df = spans.pieces(
        event_spans_df, ["project"], ["events"], sessions.GAP
    )
    assert_rows(partial_spans_df.select("events"), [(60_000,)] * 6)


def test_hub_edges_are_distributed_across_partitions(spark):
    edges_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS src", "id AS dst"
    )
    with network(edges_df) as graph:
        partition_sizes = [
            row[1]
            for row in graph.arcs.groupBy(F.spark_partition_id()).count().collect()
        ]
        message_count = graph.send(spark.range(2).toDF("node")).count()
    assert graph.hubs == [0]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)
    assert message_count == 30_001


def test_messages_to_hub_are_aggregated_across_blocks(spark):
    edges_df = add_self_loops(
        spark.range(1, 30_000).selectExpr("id AS src", "0L AS dst")
    )
    with inboxes(edges_df, spark.range(30_000).toDF("node")) as graph:
        partition_sizes = [
            row[1]
            for row in graph.arcs.groupBy(F.spark_partition_id()).count().collect()
        ]
        senders_df = graph.nodes.select("node", "readers")
        aggregated_df = graph.gather(
            senders_df, lambda df: df.groupBy("node", "block").count()
        )
        counts = sorted(aggregated_df.select("node", "count").collect())
    assert graph.hubs == [0]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert counts == [(0, 30_000), *((node, 1) for node in range(1, 30_000))]


def test_running_aggregates_carry_across_blocks(spark, small_blocks):
    rng = random.Random(0)
    rows = [
        (group, position, rng.choice([None, *range(-5, 6)]))
        for group in "ab"
        for position in [-(2**62), *rng.sample(range(-50, 50), 60), 2**62]
    ]
    aggregates = {
        "sum": running.total("v"),
        "max": running.running_max("v"),
        "min": running.least("v"),
    }
    df = spark.createDataFrame(rows, "g string, position bigint, v bigint")

    expected = []
    for group, position, _ in rows:
        preceding_values = [
            v for g, p, v in rows if g == group and p < position and v is not None
        ]
        extremes = max(preceding_values, default=None), min(
            preceding_values, default=None
        )
        expected.append((group, position, sum(preceding_values), *extremes))
    result_df = running.with_running_aggregates(df, ["g"], "position", aggregates)
    assert_rows(result_df.select("g", "position", *aggregates), expected)


@pytest.mark.parametrize("grid_seconds", [1, 7, 3600])
def test_merged_spans_are_independent_of_grid_size(spark, grid_seconds):
    bounds = [
        (0, 100),
        (10, 20),
        (50, 50),
        (100, 110),
        (111, 111),
        (111, 112),
        (113, 113),
    ]
    df = spark.createDataFrame(bounds, "a int, b int").selectExpr(
        "timestamp_seconds(a) AS session_start",
        "timestamp_seconds(b) AS session_end",
        "1 AS n",
    )
    merged_df = spans.merge_spans(df, [], ["n"], timedelta(seconds=grid_seconds))
    result_df = merged_df.select(
        F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n"
    )
    assert_rows(result_df, [(0, 110, 4), (111, 112, 2), (113, 113, 1)])


def test_short_stored_spans_are_sorted_in_hourly_buckets(spark, monkeypatch):
    rng = random.Random(0)
    original_mark_chains = spans.mark_chains
    max_group_sizes = []
    bounds = [
        (project, start, start + rng.choice([0, 60, 60, 300] * 20 + [3600, 20_000]))
        for project in ("en", "", None)
        for start in rng.choices(range(-86_400, 86_400, 60), k=600)
    ]
    df = spark.createDataFrame(bounds, "project string, a int, b int").select(
        "project", F.timestamp_seconds("a"), F.timestamp_seconds("b"), F.lit(1)
    )
    merge_args = (
        df.toDF("project", "session_start", "session_end", "n"),
        ["project"],
        ["n"],
    )
    expected = collect_sorted_rows(spans.merge_spans(*merge_args, sessions.GAP))

    def spy_mark_chains(spans_df, by):
        max_group_sizes.append(
            spans_df.groupBy(*by).count().agg(F.max("count")).first()[0]
        )
        return original_mark_chains(spans_df, by)

    monkeypatch.setattr(spans, "mark_chains", spy_mark_chains)
    assert_rows(spans.merge_stored_spans(*merge_args, sessions.GAP), expected)
    assert max(max_group_sizes) < 40


def test_large_top_k_is_limited_per_partition_before_final_ranking(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr("id % 2 AS parity", "id")
    top_k_df = top_k(df, 1500, ["id"], ["parity"])
    assert "_origin" in get_query_plan(top_k_df)
    assert_rows(top_k_df, [(n % 2, n // 2 + 1, n) for n in range(3000)])


def test_long_range_explodes_without_gaps_or_duplicates(spark):
    numbers_df = series.explode_range(
        spark.range(1), F.lit(-4), F.lit(75_000), "n", stride=3
    )
    assert_rows(numbers_df.select("n"), [(n,) for n in range(-4, 75_001, 3)])
