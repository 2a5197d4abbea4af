"""Helpers for inspecting stage metrics and physical plans, including intermediate writes."""

from __future__ import annotations

import contextlib
import io
import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall.plans.catalog import Query
from footfall.runtime import settings
from footfall.sources.tables import Table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action`` with automatic broadcast joins disabled."""
    with settings(spark, NO_BROADCAST_CONF):
        return sum(
            stage.shuffleWriteBytes() for stage in _collect_stages(spark, action)
        )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def assert_plans_scale(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Assert that no query or micro-batch plan needs Python execution, a cross join or a broadcast."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_replace_load = Table.replace_load

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch, settings(spark, NO_BROADCAST_CONF):
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            Table,
            "replace_load",
            lambda table, df, load_id: original_replace_load(
                table, record_plan(df), load_id
            ),
        )
        record_plan(query(spark, data_dir))
    for operator in ("Python", "Pandas", "CartesianProduct", "Broadcast"):
        assert not any(operator in plan for plan in plans)
