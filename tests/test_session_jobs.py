"""Backfilling, rebuilding and reporting on the session table."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.jobs import sessions as jobs
from footfall.operators import messages, sessions
from footfall.sources.tables import RawTable, SessionTable, read_current
from footfall.streaming.runs import RunConfig
from footfall.streaming.sessions import sessionize_topic
from footfall.streaming.upserts import upsert_sessions
from tests.comparison import assert_rows, collect_sorted_rows
from tests.odd_tables import at_minute


@pytest.fixture
def raw_table(spark, new_table):
    staged_rows = [
        ('{"project":"en","views":1}', at_minute(0.1)),
        ('{"project":"en","views":"7"}', at_minute(0.9)),
        ('{"project":"en","views":1.5}', at_minute(1.1)),
        ('{"project":null,"views":"x"}', at_minute(0.3)),
    ]
    raw_df = spark.createDataFrame(
        staged_rows, "text string, ingested_at timestamp"
    ).selectExpr(
        "parse_json(text) AS raw",
        "'hour.gz' AS source_file",
        "1 AS line_number",
        "ingested_at",
    )
    table = RawTable(new_table())
    table.create(spark)
    table.append(raw_df)
    return table.name


def test_backfill_appends_minute_buckets(spark, raw_table, new_table):
    table = new_table()
    first_minute = [
        ("en", at_minute(0), at_minute(10), 2, 8, None),
        ("unknown", at_minute(0), at_minute(10), 1, None, None),
    ]
    buckets = [*first_minute, ("en", at_minute(1), at_minute(11), 1, 2, None)]
    assert_rows(jobs.backfill(spark, raw_table, table), buckets)
    assert_rows(
        jobs.backfill(spark, raw_table, table, before=at_minute(1)), first_minute
    )
    stored_df = read_current(spark, table).filter("loaded_at IS NOT NULL")
    assert_rows(stored_df.select(*sessions.SESSION_COLUMNS), buckets + first_minute)


def test_rebuild_truncate_and_backfill_options_are_independent(
    spark, raw_table, new_table, feed, tmp_path
):
    table = new_table()
    feed.send(("en", 0), ("de", 60))

    def count_by_origin():
        return dict(
            collect_sorted_rows(read_current(spark, table).groupBy("origin").count())
        )

    def rebuild(**options):
        return jobs.rebuild(
            spark, feed.topic, table, str(tmp_path / "state"), **options
        )

    rebuild(seed_from=raw_table)
    assert count_by_origin() == {"backfill": 3, "stream": 1}
    rebuild()
    assert count_by_origin() == {"backfill": 3, "stream": 2}
    rebuild(empty_first=True, seed_from=raw_table, before=at_minute(1))
    assert count_by_origin() == {"backfill": 2, "stream": 1}
    checkpoint = rebuild(empty_first=True)
    assert count_by_origin() == {"stream": 1}

    feed.send(("fr", 120))
    sessionize_topic(spark, feed.topic, table, RunConfig(checkpoint)).awaitTermination()
    assert_rows(read_current(spark, table).select("project"), [("de",), ("en",)])


def test_dashboard_applies_limit_before_aggregating(spark, new_table):
    table = SessionTable(new_table())
    table.create(spark)
    rows = [
        ("en", at_minute(5), 2, 10, 100),
        ("de", at_minute(45), 1, None, None),
        ("en", at_minute(190), 4, 5, 50),
    ]
    table.append(
        spark.createDataFrame(
            rows, ["project", "session_start", *sessions.MEASURES]
        ).selectExpr("*", "session_start AS session_end", "'stream' AS origin")
    )

    def get_section(section, **options):
        dashboard_df = jobs.session_dashboard(
            spark, table.name, **{"now": at_minute(240), **options}
        )
        return {
            label: amount
            for name, _, label, amount in collect_sorted_rows(dashboard_df)
            if name == section
        }

    assert get_section("summary") == {
        "sessions": 3,
        "events": 7,
        "views": 15,
        "bytes": 150,
    }
    assert list(get_section("summary", limit=2).values()) == [2, 5, 5, 50]
    assert get_section("summary", limit=None) == get_section("summary")
    assert list(get_section("summary", hours=1, now=at_minute(720)).values()) == [
        0,
        0,
        0,
        0,
    ]
    assert get_section("trend") == {
        f"2024-01-31 0{h}:00": n for h, n in enumerate([3, 0, 0, 4])
    }
    assert list(get_section("project").items()) == [("en", 6), ("de", 1)]


def test_session_start_filter_does_not_truncate_sessions(spark, feed):
    feed.send(("en", 0), ("en", 10), ("en", 20), ("en", 30.5))
    sessions_df = sessions.sessionize(messages.parse_events(feed.topic.read(spark)))
    recent_df = sessions_df.filter(F.col("session_start") >= F.lit(at_minute(5)))
    assert_rows(recent_df, [("en", at_minute(30.5), at_minute(40.5), 1, 1, 10)])


def test_session_gap_must_be_positive(spark, feed):
    with pytest.raises(ValueError, match="must be positive"):
        sessions.sessionize(messages.parse_events(feed.topic.read(spark)), timedelta(0))


def test_compaction_preserves_rows_and_upsert_offsets(spark, new_table, feed, tmp_path):
    table = SessionTable(new_table())
    table.create(spark)
    existing_rows = [
        (
            "de",
            at_minute(n),
            at_minute(n + 10),
            1,
            None,
            5,
            at_minute(30 + n),
            "stream",
            f"old-{n}",
        )
        for n in (0, 1)
    ]
    schema = (
        f"{sessions.SESSION_SCHEMA}, loaded_at timestamp, origin string, load_id string"
    )
    table.append(spark.createDataFrame(existing_rows * 2, schema))
    feed.send(("en", 0), ("en", 3))

    def upsert_and_read(checkpoint):
        run_config = RunConfig(str(tmp_path / checkpoint))
        upsert_sessions(spark, feed.topic, table.name, run_config).awaitTermination()
        return table.read(spark).drop("load_id")

    rows_before_compaction = collect_sorted_rows(upsert_and_read("first"))
    assert jobs.compact_batches(spark, table.name) == 2
    assert jobs.compact_batches(spark, table.name) == 0
    assert_rows(upsert_and_read("second"), rows_before_compaction)
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 2
