"""Queries on saved and discovered funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import funnels
from footfall.plans.sql_terms import FUNNEL_STEPS, LINKS
from footfall.sources.datasets import DataDir, read_table


def _read_inputs(spark: SparkSession, data_dir: DataDir) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "funnel_defs"), read_table(
        spark, data_dir, "nav_edges"
    )


def funnel_step_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count transitions between consecutive steps of saved funnels, with the minimum per funnel."""
    return funnels.compute_step_counts(*_read_inputs(spark, data_dir))


FUNNEL_STEP_COUNTS_SQL = f"""
WITH {FUNNEL_STEPS}
SELECT funnel_id, step, prev AS from_page, curr AS to_page, transitions,
       min(transitions) OVER (PARTITION BY funnel_id) AS completions
FROM funnel_steps
"""


def funnel_completions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the completion count, bottleneck step and status of each saved funnel."""
    return funnels.evaluate_funnels(*_read_inputs(spark, data_dir))


FUNNEL_COMPLETIONS_SQL = f"""
WITH {FUNNEL_STEPS}
SELECT funnel_id, coalesce(len(steps), 0)::INT AS step_count,
       coalesce(transitions, 0) AS completions, step AS bottleneck_step,
       CASE WHEN step IS NULL THEN 'too_short' WHEN transitions = 0 THEN 'no_traffic'
            ELSE 'ok' END AS status
FROM funnel_defs LEFT JOIN funnel_steps USING (funnel_id)
QUALIFY row_number() OVER (PARTITION BY funnel_id ORDER BY transitions, step) = 1
"""


def funnel_dropoffs_by_month(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly completions, drop-offs and conversion rate for each saved funnel."""
    return funnels.compute_monthly_dropoffs(*_read_inputs(spark, data_dir))


FUNNEL_DROPOFFS_BY_MONTH_SQL = f"""
WITH {FUNNEL_STEPS},
monthly_steps AS (
    SELECT funnel_id, dump_month, step, coalesce(sum(n), 0)::BIGINT AS transitions
    FROM (SELECT *, unnest((SELECT list(DISTINCT dump_month) FROM nav_edges)) AS dump_month
          FROM step_pairs)
    LEFT JOIN nav_edges USING (dump_month, prev, curr) GROUP BY ALL)
SELECT *, entered - completions AS dropoffs, completions / nullif(entered, 0) AS conversion,
       completions - lag(completions) OVER (PARTITION BY funnel_id ORDER BY dump_month)
           AS completions_change
FROM (SELECT funnel_id, dump_month, arg_min(transitions, step) AS entered,
             min(transitions) AS completions FROM monthly_steps GROUP BY ALL)
"""


def top_three_step_funnels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 100 of all possible three-page funnels, ranked by completions."""
    return funnels.find_top_three_step_funnels(read_table(spark, data_dir, "nav_edges"))


TOP_THREE_STEP_FUNNELS_SQL = f"""
WITH {LINKS}
SELECT row_number() OVER (ORDER BY completions DESC, first_page, second_page, third_page)::INT
           AS position, *
FROM (SELECT a.prev AS first_page, a.curr AS second_page, b.curr AS third_page,
             a.weight AS first_transitions, b.weight AS second_transitions,
             least(a.weight, b.weight) AS completions
      FROM links a JOIN links b ON a.curr = b.prev AND a.prev <> b.curr
      ORDER BY completions DESC, first_page, second_page, third_page LIMIT 100)
"""


def funnel_unknown_steps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find saved funnel steps missing from all navigation dumps and suggest a matching title."""
    return funnels.find_unknown_steps(*_read_inputs(spark, data_dir))


FUNNEL_UNKNOWN_STEPS_SQL = """
WITH known AS (
    SELECT name, sum(n) AS traffic FROM (SELECT unnest([prev, curr]) AS name, n FROM nav_edges)
    GROUP BY name),
unknown AS (
    SELECT step, count(DISTINCT funnel_id) AS funnels, min(funnel_id) AS first_funnel_id
    FROM (SELECT funnel_id, unnest(steps) AS step FROM funnel_defs) ANTI JOIN known ON name = step
    WHERE step IS NOT NULL GROUP BY step)
SELECT unknown.*, first(name ORDER BY traffic DESC, name) AS suggestion
FROM unknown LEFT JOIN known
  ON lower(replace(trim(step, ' '), ' ', '_')) = lower(replace(trim(name, ' '), ' ', '_'))
GROUP BY ALL
"""
