"""Evaluate models on held-out data and check approximations against their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.models import forecast, link_types, recommendations, rhythms
from footfall.operators import navigation, sketches
from footfall.plans import logs, models, sessions, topic
from footfall.plans.navigation import edge_weighted_sample
from footfall.plans.sql_terms import LOG_LINES, MESSAGES
from footfall.sources.datasets import read_table
from tests.brute_force import SiteGraph, area_under_curve
from tests.comparison import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.odd_tables import at_minute


def split_links(data_dir):
    site = SiteGraph(data_dir)
    test_links = {link for link in site.links if site.first_edge[link] % 10 == 0}
    return set(site.links) - test_links, test_links


def test_recommendations_are_ranked_and_exclude_training_links(spark, data_dir):
    train_links, test_links = split_links(data_dir)
    pages = {page for link in train_links for page in link}
    recs_by_page = defaultdict(list)
    for page, *rec in collect_sorted_rows(models.link_recommendations(spark, data_dir)):
        recs_by_page[page].append(rec)
    assert set(recs_by_page) == {prev for prev, _ in train_links}
    for page, recs in recs_by_page.items():
        positions, targets, scores, hits = map(list, zip(*recs, strict=True))
        candidates = {
            target for target in pages - {page} if (page, target) not in train_links
        }
        assert positions == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates & set(targets)) == len(targets)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        assert hits == [(page, target) in test_links for target in targets]


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_links, test_links = split_links(sample_dir)
    in_degrees = Counter(curr for _, curr in train_links)
    popular_pages = sorted(in_degrees, key=lambda page: (-in_degrees[page], page))
    baseline_hits = 0
    for page in {prev for prev, _ in train_links}:
        candidates = [
            target
            for target in popular_pages
            if target != page and (page, target) not in train_links
        ]
        baseline_hits += sum((page, target) in test_links for target in candidates[:10])
    assert (
        models.link_recommendations(spark, sample_dir).filter("hit").count()
        > 1.5 * baseline_hits
    )


def test_top_k_recommendations_are_prefix_of_full_ranking(spark, odd_dir):
    links_df = navigation.links(read_table(spark, odd_dir, "nav_edges"))
    top_k_df, full_df = (
        recommendations.recommend_links(links_df, k).select("page", "position", "score")
        for k in (3, 500)
    )
    assert_rows(top_k_df, collect_sorted_rows(full_df.filter("position <= 3")))


def test_link_types_are_predicted_without_label_leakage(spark, sample_dir):
    predictions = collect_sorted_rows(models.link_type_classifier(spark, sample_dir))
    scores_by_class = [
        [row[4] for row in predictions if row[3] is label] for label in (True, False)
    ]
    assert area_under_curve(*scores_by_class) > 0.78

    is_held_out = F.concat_ws("\t", "prev", "curr").isin(
        ["\t".join(row[:2]) for row in predictions]
    )
    masked_df = read_table(spark, sample_dir, "nav_edges").withColumn(
        "type", F.when(is_held_out, "other").otherwise(F.col("type"))
    )
    masked_predictions = collect_sorted_rows(link_types.evaluate_on_held_out(masked_df))
    assert [row[4] for row in masked_predictions] == pytest.approx(
        [row[4] for row in predictions], abs=1e-6
    )


def test_every_held_out_labelled_link_is_scored(spark, data_dir):
    site = SiteGraph(data_dir)
    labels_sql = """SELECT prev, curr, bool_or(type = 'link') FROM nav_edges
                  WHERE type IN ('link', 'other') GROUP BY ALL"""
    expected = [
        (prev, curr, site.links[prev, curr], label)
        for prev, curr, label in fetch_sql_rows(labels_sql, data_dir)
        if (prev, curr) in site.links and site.first_edge[prev, curr] % 5 == 0
    ]
    predictions_df = models.link_type_classifier(spark, data_dir)
    assert_rows(
        predictions_df.filter("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_forecast_includes_actuals_and_mean_baseline(spark, data_dir):
    sql = """
        WITH hourly AS (SELECT project, date_trunc('hour', session_start) AS hour_start,
                               sum(events)::BIGINT AS events FROM session_metrics GROUP BY ALL),
        grid AS (
            SELECT project, unnest(range(TIMESTAMPTZ '2024-01-30', TIMESTAMPTZ '2024-01-31',
                                         INTERVAL 1 HOUR)) AS hour_start,
                   sum(events) / (SELECT date_diff('hour', min(hour_start), '2024-01-30')
                                  FROM hourly) AS baseline
            FROM hourly WHERE hourly.hour_start < '2024-01-30' GROUP BY project)
        SELECT project, hour_start, coalesce(events, 0), baseline
        FROM grid LEFT JOIN hourly USING (project, hour_start)"""
    forecast_df = models.hourly_traffic_forecast(spark, data_dir).filter(
        "predicted_events >= 0"
    )
    assert_rows(forecast_df.drop("predicted_events"), fetch_sql_rows(sql, data_dir))


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    forecast_df = models.hourly_traffic_forecast(spark, sample_dir)
    rows = collect_sorted_rows(forecast_df)
    baseline_error, model_error = (
        sum(abs(row[2] - row[column]) for row in rows) for column in (3, 4)
    )
    assert model_error < 0.85 * baseline_error

    sessions_df = read_table(spark, sample_dir, "session_metrics")
    history_df = sessions_df.filter(F.col("session_start") < F.lit(models.FORECAST_DAY))
    history_only_forecast_df = forecast.forecast_hourly_events(
        history_df, models.FORECAST_DAY
    )
    assert_rows(
        history_only_forecast_df.drop("actual_events"),
        collect_sorted_rows(forecast_df.drop("actual_events")),
    )


def test_hourly_profile_clusters_are_valid_k_means_solution(spark, data_dir):
    profiles = defaultdict(lambda: np.zeros(24))
    sql = "SELECT project, hour(session_start), events FROM session_metrics WHERE events > 0"
    for project, hour, events in fetch_sql_rows(sql, data_dir):
        profiles[project][hour] += events
    profiles = {
        project: profile / profile.sum() for project, profile in profiles.items()
    }

    def compute_centroids(labels):
        members = {
            c: [profiles[p] for p in labels if labels[p] == c]
            for c in set(labels.values())
        }
        return {label: np.mean(vectors, axis=0) for label, vectors in members.items()}

    rows = collect_sorted_rows(models.project_rhythm_clusters(spark, data_dir))
    centroids = compute_centroids({project: cluster for project, _, cluster, _ in rows})
    assert [row[:2] for row in rows] == sorted(
        (p, profile.argmax()) for p, profile in profiles.items()
    )
    for project, _, cluster, distance in rows:
        assert distance == pytest.approx(
            math.dist(profiles[project], centroids[cluster])
        )
        assert all(
            distance <= math.dist(profiles[project], centroid) + 1e-9
            for centroid in centroids.values()
        )

    peak_buckets = {
        project: profile.argmax() // 6 for project, profile in profiles.items()
    }
    baseline_inertia = sum(
        math.dist(profiles[p], compute_centroids(peak_buckets)[b]) ** 2
        for p, b in peak_buckets.items()
    )
    assert sum(row[3] ** 2 for row in rows) <= baseline_inertia + 1e-9


def test_no_empty_clusters_when_all_projects_peak_at_night(spark):
    rows = [
        (f"p{hour}{suffix}", at_minute(60 * hour), 1)
        for hour in range(5)
        for suffix in "ab"
    ]
    sessions_df = spark.createDataFrame(
        rows, "project string, session_start timestamp, events bigint"
    )
    assignments = collect_sorted_rows(
        rhythms.cluster_hourly_profiles(sessions_df)
        .select("peak_hour", "cluster_id")
        .distinct()
    )
    assert len(assignments) == 5
    assert {cluster for _, cluster in assignments} == {0, 1, 2, 3}


def test_approx_distinct_pages_is_within_three_percent(spark, data_dir):
    sql = f"""WITH {MESSAGES}
        SELECT project, event_ts::DATE, count(*), count(DISTINCT page) FROM typed_events
        WHERE page IS NOT NULL GROUP BY CUBE (1, 2) HAVING count(*) > 0"""
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(sql, data_dir)}
    rows = collect_sorted_rows(topic.approx_distinct_pages(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for grain, project, day, events, pages in rows:
        group_keys = [
            name
            for name, key in (("project", project), ("day", day))
            if key is not None
        ]
        assert grain == ("_".join(group_keys) or "total")
        assert (events, pytest.approx(pages, rel=0.03)) == exact_counts[project, day]


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {page for page, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for page, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - exact_counts[page]) <= 0.001 * total <= exact_counts[page]


def test_log_heavy_hitters_are_within_error_bounds(spark, data_dir):
    sql = f"WITH {LOG_LINES} SELECT page, count(*) FROM log_records WHERE page NOTNULL GROUP BY 1"
    heavy_hitters = collect_sorted_rows(logs.approx_heavy_pages(spark, data_dir))
    assert_heavy_hitters(heavy_hitters, dict(fetch_sql_rows(sql, data_dir)))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    page_expr = "if(id % 10 = 0, concat('hot', floor(sqrt(id / 10 % 2500))), string(id)) AS page"
    records_df = spark.range(400_000).selectExpr(page_expr)
    exact_counts = dict(collect_sorted_rows(records_df.groupBy("page").count()))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitter_pages(records_df)), exact_counts
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
        SELECT project, measure, list(value) FROM (
            SELECT project, unnest(['duration_ms', 'events', 'total_views']) AS measure,
                   unnest([epoch_ms(session_end) - epoch_ms(session_start), events, total_views])
                       AS value FROM session_metrics)
        WHERE value IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: np.array(row[2]) for row in fetch_sql_rows(sql, data_dir)}
    rows = collect_sorted_rows(sessions.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for project, measure, _, *estimates in rows:
        values = groups[project, measure]
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= q
                <= np.mean(values <= estimate) + 0.01
            )


def test_weighted_sample_is_unbiased_and_deterministic(spark, data_dir):
    edges_df = read_table(spark, data_dir, "nav_edges")
    sample = collect_sorted_rows(edge_weighted_sample(spark, data_dir))
    all_edges = collect_sorted_rows(edges_df)
    assert set(sample) <= {
        (*edge, max(edge[-1], 5000)) for edge in all_edges if edge[-1] > 0
    }
    assert {(*edge, edge[-1]) for edge in all_edges if edge[-1] >= 5000} <= set(sample)
    for weight_range in (range(1, 500), range(500, 5000)):
        expected = sum(
            edge[-1] / 5000 for edge in all_edges if edge[-1] in weight_range
        )
        assert abs(
            sum(row[-2] in weight_range for row in sample) - expected
        ) <= 3 + 4 * math.sqrt(expected)
    assert_rows(navigation.weighted_sample(edges_df.repartition(5, "curr")), sample)
