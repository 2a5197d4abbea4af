"""Model training and evaluation queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import forecast, link_types, next_page, recommendations, rhythms
from footfall.plans.sql_terms import MARKERS
from footfall.sources.datasets import DataDir, read_table

SMOOTHING_ALPHAS = (1, 10, 100, 1000, 10_000)
FORECAST_DAY = datetime(2024, 1, 30, tzinfo=UTC)


def next_page_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the next-page model's log loss on the latest month for each smoothing alpha."""
    return next_page.evaluate_smoothing(
        read_table(spark, data_dir, "nav_edges"), SMOOTHING_ALPHAS
    )


NEXT_PAGE_MODEL_SQL = f"""
WITH used AS (
    SELECT prev, curr, n, is_test, if(is_test, 0, n) AS trained
    FROM (SELECT *, dump_month = max(dump_month) OVER () AS is_test FROM nav_edges)
    WHERE n > 0 AND prev <> curr AND prev NOT IN {MARKERS} AND curr NOT IN {MARKERS}),
vocabulary AS (SELECT count(*) FROM (SELECT prev FROM used UNION SELECT curr FROM used)),
tests AS (
    SELECT n, sum(trained) OVER (PARTITION BY prev, curr) AS seen,
           sum(trained) OVER (PARTITION BY prev) AS departures,
           (sum(trained) OVER (PARTITION BY curr) + 1)
               / (sum(trained) OVER () + (FROM vocabulary)) AS popularity,
           unnest([1, 10, 100, 1000, 10000]) AS alpha
    FROM used QUALIFY is_test),
losses AS (
    SELECT alpha, sum(n)::BIGINT AS test_transitions,
           -sum(n * ln((seen + alpha * popularity) / (departures + alpha))) / sum(n) AS log_loss
    FROM tests GROUP BY alpha)
SELECT *, row_number() OVER (ORDER BY round(log_loss, 9), alpha) = 1 AS best FROM losses
"""


def link_recommendations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recommend ten new links per page and evaluate them on a 10% holdout set of links."""
    return recommendations.evaluate_on_held_out(
        read_table(spark, data_dir, "nav_edges")
    )


def link_type_classifier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict the probability that each link in a 20% holdout set is a hyperlink."""
    return link_types.evaluate_on_held_out(read_table(spark, data_dir, "nav_edges"))


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: DataDir, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly event counts per project for ``day``."""
    return forecast.forecast_hourly_events(
        read_table(spark, data_dir, "session_metrics"), day
    )


def traffic_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect days when a project's traffic deviates sharply from its daily median."""
    return forecast.detect_daily_anomalies(
        read_table(spark, data_dir, "session_metrics")
    )


TRAFFIC_ANOMALIES_SQL = """
WITH began AS (SELECT *, session_start::DATE AS traffic_day FROM session_metrics),
days AS (
    SELECT project, unnest(generate_series(min(traffic_day), max(traffic_day),
                                           INTERVAL 1 DAY))::DATE AS traffic_day
    FROM began GROUP BY project HAVING max(traffic_day) - min(traffic_day) >= 6),
levels AS (
    SELECT *, median(total_events) OVER (PARTITION BY project) AS median_events
    FROM (SELECT project, traffic_day, coalesce(sum(events), 0)::BIGINT AS total_events
          FROM days LEFT JOIN began USING (project, traffic_day) GROUP BY ALL)),
spreads AS (
    SELECT *, greatest(median(abs(total_events - median_events)) OVER (PARTITION BY project), 1)
               AS spread FROM levels)
SELECT *, (total_events - median_events) / spread AS score,
       if(score > 0, 'spike', 'drop') AS direction
FROM spreads WHERE abs(score) > 5
"""


def project_rhythm_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group projects into four clusters by their hour-of-day traffic profile."""
    return rhythms.cluster_hourly_profiles(
        read_table(spark, data_dir, "session_metrics")
    )
