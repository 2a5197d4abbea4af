"""Streaming jobs produce the same results regardless of micro-batch boundaries and crashes."""

from __future__ import annotations

import json
import os
import shutil
from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from footfall.jobs.logs import publish_logs
from footfall.operators import funnels, logs, messages, raw, traffic
from footfall.operators.messages import POSITION_COLUMNS
from footfall.operators.sessions import SESSION_COLUMNS, mark_open
from footfall.operators.spans import mark_chains
from footfall.plans import sql_terms, streams
from footfall.sources import text_files
from footfall.sources.datasets import SCHEMAS, read_table, stream_parquet
from footfall.sources.tables import SessionTable, Table, read_current
from footfall.sources.topics import FolderTopic
from footfall.streaming import (
    modelled,
    resends,
    sessions,
    silences,
    staging,
    totals,
    upserts,
    windows,
)
from footfall.streaming.runs import RunConfig
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.odd_tables import at_minute, write_gzip
from tests.topics import TopicProducer, crash_after

SEND_ORDER = "msg_time"
ARRIVAL_ORDER = "arrived_at, msg_partition, msg_offset"


@pytest.fixture
def run(tmp_path):
    return RunConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def table(new_table):
    return new_table()


def split_into_thirds(data_dir, order_by, table_name="topic_messages"):
    rows = fetch_sql_rows(f"SELECT * FROM {table_name} ORDER BY {order_by}", data_dir)
    return [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]


def replay_with_restart(
    batches, publish_batch, start_query, write_method="replace_load"
):
    """Run a job after each batch, crashing the second run after its write and restarting it."""
    for batch_index, batch in enumerate(batches):
        publish_batch(batch)
        if batch_index == 1:
            with crash_after(Table, write_method):
                start_query().awaitTermination()
        start_query().awaitTermination()


def spans(spark, table):
    return read_current(spark, table).select(
        "project", "session_start", "session_end", "events"
    )


@pytest.mark.parametrize(
    ("job", "order", "sql"),
    [
        (sessions.sessionize_topic, SEND_ORDER, streams.STREAM_SESSIONS_SQL),
        (windows.hourly_traffic, SEND_ORDER, streams.STREAM_HOURLY_TRAFFIC_SQL),
        (windows.sliding_top_pages, SEND_ORDER, streams.STREAM_SLIDING_TOP_PAGES_SQL),
        (silences.alert_on_silence, SEND_ORDER, streams.STREAM_SILENCE_ALERTS_SQL),
        (resends.drop_resends, ARRIVAL_ORDER, streams.STREAM_RESEND_DEDUPE_SQL),
    ],
    ids=["sessions", "hours", "leaderboard", "silences", "resends"],
)
def test_results_are_independent_of_batching_and_retries(
    spark, odd_dir, feed, table, run, job, order, sql
):
    replay_with_restart(
        split_into_thirds(odd_dir, order),
        feed.add,
        lambda: job(spark, feed.topic, table, run),
    )
    partition_columns = ["load_id", "day", "session_day", "last_day"]
    ignored_columns = [
        *partition_columns,
        "loaded_at",
        "origin",
        "msg_key",
        "msg_value",
    ]
    assert_matches_sql(read_current(spark, table).drop(*ignored_columns), sql, odd_dir)


def make_pageview(page, minute, project="en"):
    """Build a synthetic pageview message with two views."""
    value = json.dumps({"project": project, "page": page, "views": 2}).encode()
    return (
        None,
        value,
        "views",
        0,
        0,
        None if minute is None else at_minute(minute),
        at_minute(0),
    )


def read_leaderboards(spark, table):
    return read_current(spark, table).drop("load_id", "day")


def test_leaderboard_keeps_one_state_row_per_window(spark, feed, table, run):
    edge_cases = [
        make_pageview("P7", 1),
        make_pageview("P7", None),
        make_pageview("P7", 900, project=None),
    ]
    feed.add(
        [
            *(make_pageview(f"P{n}", 1) for n in range(50)),
            *edge_cases,
            make_pageview(None, 45),
        ]
    )
    query = windows.sliding_top_pages(spark, feed.topic, table, run, k=2)
    query.awaitTermination()
    top_pages = [(1, "P7", 2, 4), (2, "P0", 1, 2)]
    assert_rows(
        read_leaderboards(spark, table),
        [(at_minute(m), *row) for m in (-45, -30) for row in top_pages],
    )
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        == 11
    )


@pytest.mark.parametrize(("restarts", "in_closing_window"), [(True, 1), (False, 2)])
def test_late_pageview_counts_in_windows_not_yet_written(
    spark, feed, table, run, restarts, in_closing_window
):
    def process_available():
        window_options = {
            "length": timedelta(minutes=25),
            "slide": timedelta(minutes=10),
        }
        per_file_config = replace(run, batch_size=1)
        windows.sliding_top_pages(
            spark, feed.topic, table, per_file_config, **window_options
        ).awaitTermination()

    feed.add([make_pageview("Home", 5), make_pageview(None, 30)])
    if restarts:
        process_available()
    feed.add([make_pageview("Home", 14), make_pageview(None, 50)])
    process_available()
    counts = {-10: in_closing_window, 0: 2, 10: 1}
    expected = [
        (at_minute(minute), 1, "Home", count, 2 * count)
        for minute, count in counts.items()
    ]
    assert_rows(read_leaderboards(spark, table), expected)


def test_deduplication_leaves_retained_messages_unchanged(
    spark, odd_dir, feed, table, run
):
    sent_rows = fetch_sql_rows("SELECT * FROM topic_messages", odd_dir)
    feed.add(sent_rows)
    resends.drop_resends(spark, feed.topic, table, run).awaitTermination()
    assert (
        set()
        < set(collect_sorted_rows(read_current(spark, table).drop("load_id", "day")))
        < set(sent_rows)
    )


def test_dropped_duplicate_extends_deduplication_window(spark, feed, table, run):
    for offset, minute in enumerate([0, 60, 120, 180.5]):
        feed.add([(None, b"same", "views", 0, offset, at_minute(0), at_minute(minute))])
        resends.drop_resends(spark, feed.topic, table, run).awaitTermination()
    assert_rows(read_current(spark, table).select("msg_offset"), [(0,), (3,)])


def test_staging_is_exactly_once_and_counts_skipped_messages(
    spark, odd_dir, feed, table, run
):
    batches = split_into_thirds(odd_dir, ARRIVAL_ORDER)
    for batch in batches:
        feed.add(batch)
    small_batch_config = replace(run, batch_size=1)
    with crash_after(Table, "replace_load"):
        staging.stage_topic(
            spark, feed.topic, table, small_batch_config
        ).awaitTermination()
    query = staging.stage_topic(spark, feed.topic, table, small_batch_config)
    query.awaitTermination()

    single_batch_df = messages.to_raw_rows(
        messages.parse_payloads(feed.topic.read(spark))
    )
    expected = collect_sorted_rows(raw.to_typed_rows(single_batch_df))
    assert_rows(raw.to_typed_rows(read_current(spark, table)), expected)
    batch_metrics = [
        progress.observedMetrics["staging"] for progress in query.recentProgress
    ]
    assert [metrics.staged + metrics.skipped for metrics in batch_metrics] == list(
        map(len, batches)
    )
    assert sum(metrics.staged for metrics in batch_metrics) == len(expected)


@pytest.mark.parametrize(
    ("start", "offsets"), [("latest", [2, 3]), ({"views": {0: 1}}, [1, 2, 3])]
)
def test_starting_offsets_apply_only_to_first_run(
    spark, feed, table, run, start, offsets
):
    feed.send(("en", 0))
    for minute in range(1, 4):
        feed.send(("en", minute))
        staging.stage_topic(
            spark, feed.topic, table, replace(run, start=start)
        ).awaitTermination()
    assert_rows(
        read_current(spark, table).select("line_number"), [(n,) for n in offsets]
    )


@pytest.mark.parametrize("batch_size", [None, 1_000_000])
def test_sessions_in_arrival_order_drop_late_events(
    spark, odd_dir, feed, table, run, batch_size
):
    arrivals = fetch_sql_rows(
        f"SELECT * FROM topic_messages ORDER BY {ARRIVAL_ORDER}", odd_dir
    )
    daily_batches = [
        list(rows) for _, rows in groupby(arrivals, key=lambda row: row[-1].date())
    ]
    run = replace(run, batch_size=batch_size)
    replay_with_restart(
        daily_batches,
        feed.add,
        lambda: sessions.sessionize_topic(spark, feed.topic, table, run),
    )
    expected = brute_force.simulate_session_stream(
        brute_force.events_by_arrival_day(odd_dir)
    )
    assert_rows(read_current(spark, table).select(*SESSION_COLUMNS), expected)


@pytest.mark.parametrize("in_one_run", [False, True])
def test_captured_late_events_match_those_dropped_by_sessionization(
    spark, feed, new_table, tmp_path, in_one_run
):
    session_table = new_table()
    late_table = new_table()
    jobs = {
        session_table: sessions.sessionize_topic,
        late_table: sessions.capture_late_events,
    }
    batches = [
        [("en", 0), ("en", 10), ("de", 5)],
        [("en", 40)],
        [("fr", 1), ("it", 15), ("it", 20), ("en", 18)],
        [("zz", 120)],
    ]
    for events in batches:
        feed.send(*events)
        for table_name, job in jobs.items():
            if not in_one_run or events is batches[-1]:
                run_config = RunConfig(
                    str(tmp_path / table_name), batch_size=4 if in_one_run else None
                )
                job(spark, feed.topic, table_name, run_config).awaitTermination()

    expected = [
        ("de", 5, 15, 1),
        ("en", 0, 20, 2),
        ("en", 18, 28, 1),
        ("en", 40, 50, 1),
    ]
    expected.append(("it", 20, 30, 1))
    assert_rows(
        spans(spark, session_table),
        [(p, at_minute(start), at_minute(end), n) for p, start, end, n in expected],
    )
    late_events_df = read_current(spark, late_table)
    assert_rows(
        late_events_df.select("project", "watermark", "behind_ms"),
        [("fr", at_minute(25), 24 * 60_000), ("it", at_minute(25), 10 * 60_000)],
    )
    assert (
        late_events_df.join(
            feed.topic.read(spark), [*POSITION_COLUMNS, "msg_key", "msg_value"]
        ).count()
        == 2
    )


def test_session_stream_preaggregates_hot_project_and_captures_late_events(
    spark, feed, new_table, run, caplog, monkeypatch
):
    caplog.set_level("INFO", logger="footfall")
    session_table = new_table()
    late_table = new_table()
    sorted_row_counts = []

    def spy_mark_chains(spans_df, by):
        sorted_row_counts.append(spans_df.count())
        return mark_chains(spans_df, by)

    monkeypatch.setattr("footfall.operators.spans.mark_chains", spy_mark_chains)
    feed.send(*(("en", second / 60) for second in range(1800)))
    feed.send(("de", 100))
    feed.send(("en", 50), ("de", 200))
    batched_config = replace(run, batch_size=2000)
    query = sessions.sessionize_topic(
        spark, feed.topic, session_table, batched_config, late_table=late_table
    )
    query.awaitTermination()
    assert sorted_row_counts == [3, 2, 3]
    assert_rows(
        read_current(spark, session_table).select("project", "events"),
        [("en", 1800), ("de", 1)],
    )
    assert_rows(
        read_current(spark, late_table).select("event_ts", "watermark"),
        [(at_minute(50), at_minute(85))],
    )
    assert "Batch 2 dropped 1 late events" in caplog.text


def test_running_stream_writes_nothing_until_session_closes(spark, feed, table, run):
    feed.send(("en", 0), ("en", 3))
    query = sessions.sessionize_topic(
        spark,
        feed.topic,
        table,
        replace(run, interval=timedelta(milliseconds=50)),
        gap=timedelta(minutes=2),
        delay=timedelta(minutes=30),
    )
    try:
        query.processAllAvailable()
        assert read_current(spark, table).inputFiles() == []
        feed.send(("de", 32))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(spans(spark, table), [("en", at_minute(0), at_minute(2), 1)])


def test_window_state_uses_rocksdb_on_cluster(spark, feed, table, run, monkeypatch):
    monkeypatch.setattr("footfall.streaming.runs.is_single_machine", lambda _: False)
    for events in ([("en", 0)], [("en", 10), ("de", 90)]):
        feed.send(*events)
        query = windows.hourly_traffic(spark, feed.topic, table, run)
        query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert_rows(read_current(spark, table).select("project", "events"), [("en", 2)])


def test_batches_respect_size_limit_or_warn_on_oversized_file(
    spark, tmp_path, new_table, caplog
):
    topic = FolderTopic(str(tmp_path / "topic"), messages_per_file=10)
    publish_logs(
        spark,
        write_gzip(tmp_path / "log.gz", [f"en P{n} 1 1" for n in range(95)]),
        topic,
    )

    def stage_and_get_batch_sizes(batch_size, topic):
        run_config = RunConfig(
            str(tmp_path / f"state-{batch_size}"), batch_size=batch_size
        )
        query = staging.stage_topic(spark, topic, new_table(), run_config)
        query.awaitTermination()
        return [
            progress.observedMetrics["staging"].staged
            for progress in query.recentProgress
        ]

    batch_sizes = stage_and_get_batch_sizes(39, topic)
    assert sum(batch_sizes) == 95 and 20 < max(batch_sizes) <= 39
    assert "more than a batch" not in caplog.text
    oversized_feed = TopicProducer(tmp_path / "coarse")
    oversized_feed.send(*[("en", 0)] * 5)
    assert stage_and_get_batch_sizes(4, oversized_feed.topic) == [5]
    assert "holds 5 messages, more than a batch" in caplog.text


def test_inactivity_alert_is_raised_then_resolved(spark, feed, table, run):
    def send_and_get_alerts(*events):
        feed.send(*events)
        silences.alert_on_silence(spark, feed.topic, table, run).awaitTermination()
        return collect_sorted_rows(read_current(spark, table).drop("load_id", "day"))

    assert send_and_get_alerts(("en", 0), ("de", 75)) == []
    assert send_and_get_alerts(("de", 76)) == [("en", at_minute(0), None, None)]
    assert send_and_get_alerts(("en", 90), ("de", -500)) == [
        ("en", at_minute(0), at_minute(90), 90 * 60_000)
    ]


def test_upserted_sessions_match_batch_sessions(spark, odd_dir, feed, table, run):
    replay_with_restart(
        split_into_thirds(odd_dir, ARRIVAL_ORDER),
        feed.add,
        lambda: upserts.upsert_sessions(spark, feed.topic, table, run),
        "replace_partitions",
    )
    sql = f"""WITH {sql_terms.SESSIONS}
              SELECT *, session_end > {sql_terms.FINAL_WATERMARK} AS is_open FROM sessions"""
    assert_matches_sql(mark_open(read_current(spark, table)), sql, odd_dir)


def test_upsert_modifies_only_sessions_affected_by_new_events(spark, feed, table, run):
    existing_rows = [
        ("en", at_minute(-25), at_minute(-15), 1, None, 1, at_minute(0)),
        ("en", at_minute(-15), at_minute(-5), 2, 2, 2, at_minute(0)),
        ("en", at_minute(-15), at_minute(-5), 2, 2, 2, at_minute(1)),
        ("en", at_minute(5), at_minute(15), 4, 4, 4, at_minute(0)),
        ("de", at_minute(-9), at_minute(1), 1, None, None, at_minute(0)),
        ("de", at_minute(-9), at_minute(1), 1, None, None, at_minute(0)),
    ]
    target = SessionTable(table)
    target.create(spark)
    seed_df = spark.createDataFrame(existing_rows, SCHEMAS["session_metrics"])
    target.append(seed_df.selectExpr("*", "'stream' AS origin"))

    feed.send(("en", -5))
    merged_session = ("en", at_minute(-25), at_minute(15), 8, 7, 17)
    new_checkpoint_config = RunConfig(f"{run.checkpoint}-new")
    for run_config, expected in (
        (run, [(*merged_session, 1, 4)]),
        (run, [(*merged_session, 1, 4)]),
        (new_checkpoint_config, []),
    ):
        upserts.upsert_sessions(spark, feed.topic, table, run_config).awaitTermination()
        assert_rows(
            upserts.read_written_sessions(spark, run_config.checkpoint), expected
        )
        sessions_df = target.read(spark)
        assert_rows(
            sessions_df.filter("project = 'en'").select(*SESSION_COLUMNS),
            [merged_session],
        )
        assert_rows(
            sessions_df.filter("project = 'de'").select(*seed_df.columns),
            existing_rows[-2:],
        )


def get_table_location(spark, table):
    return Path(SessionTable(table).details(spark)["Location"].removeprefix("file:"))


def test_crashed_upsert_recovers_from_table_files_without_double_counting(
    spark, feed, table, run
):
    feed.send(("en", 0))
    upserts.upsert_sessions(spark, feed.topic, table, run).awaitTermination()
    feed.send(("en", 5))
    with crash_after(Table, "replace_partitions"):
        upserts.upsert_sessions(spark, feed.topic, table, run).awaitTermination()

    # Copy the table directory to simulate a new process: the files exist but have no catalog entry.
    shutil.copytree(
        get_table_location(spark, table), f"{get_table_location(spark, table)}_later"
    )
    new_checkpoint_config = RunConfig(f"{run.checkpoint}-new")
    upserts.upsert_sessions(
        spark, feed.topic, f"{table}_later", new_checkpoint_config
    ).awaitTermination()
    assert_rows(
        spans(spark, f"{table}_later"), [("en", at_minute(0), at_minute(15), 2)]
    )


def test_upsert_merges_sessions_transitively_and_prunes_unrelated_partitions(
    spark, feed, table, run
):
    day_minutes = 24 * 60
    bounds = [
        (-20 * day_minutes, -20 * day_minutes),
        (-9 * day_minutes, -4 * day_minutes),
        (-4 * day_minutes, -day_minutes),
        (-day_minutes, 30),
    ]
    existing_rows = [
        ("en", at_minute(start), at_minute(end), 1, 1, 1, at_minute(0))
        for start, end in [*bounds, (day_minutes, day_minutes)]
    ]
    target = SessionTable(table)
    target.create(spark)
    seed_df = spark.createDataFrame(existing_rows, SCHEMAS["session_metrics"])
    target.append(seed_df.selectExpr("*", "'stream' AS origin"))
    for unrelated_day in ("2024-01-11", "2024-02-01"):
        (file,) = get_table_location(spark, table).glob(
            f"*/session_day={unrelated_day}/*/*.parquet"
        )
        file.write_bytes(b"damaged on purpose, so that reading it would fail")

    feed.send(("en", 30))
    feed.send(("en", 35), ("de", 35))
    upserts.upsert_sessions(
        spark, feed.topic, table, replace(run, batch_size=2)
    ).awaitTermination()
    assert_rows(
        upserts.read_written_sessions(spark, run.checkpoint),
        [
            ("en", at_minute(-9 * day_minutes), at_minute(45), 5, 5, 23, 2, 3),
            ("de", at_minute(35), at_minute(45), 1, 1, 10, 1, 0),
        ],
    )


def test_reloaded_lines_retract_previous_contributions(spark, feed, new_table, run):
    typed_table = new_table()
    daily_table = new_table()
    day_minutes = 24 * 60

    def start_query():
        raw_df = stream_parquet(spark, str(feed.folder), SCHEMAS["pageviews_raw"])
        return modelled.model_pageviews(raw_df, typed_table, daily_table, run)

    def make_row(source_file, line_number, minute, project=None, views=None):
        payload = (
            "[]" if project is None else f'{{"project":"{project}","views":{views}}}'
        )
        return payload, source_file, line_number, None, at_minute(minute)

    batches = [
        [
            make_row("a", 1, 0, "en", 1),
            make_row("a", 2, 0, "en", 2),
            make_row("b", 1, 0, "fr", 4),
        ],
        [
            make_row("a", 1, day_minutes, "de", 8),
            make_row("a", 1, day_minutes, "da", 9),
            make_row("b", 1, day_minutes),
        ],
        [make_row("b", 1, 5, "it", 3), make_row("kafka:t", 1, day_minutes, "en", 5)],
        [make_row("kafka:t", 1, 0, "en", 6)],
    ]
    replay_with_restart(
        batches,
        lambda batch: feed.add(batch, "pageviews_raw"),
        start_query,
        "replace_partitions",
    )
    first_day = at_minute(0).date()
    second_day = at_minute(day_minutes).date()
    expected = [
        ("en", first_day, 2, 8, 0),
        ("de", first_day, 1, 8, 0),
        ("en", second_day, 1, 5, 0),
    ]
    assert_rows(read_current(spark, daily_table), expected)
    typed_df = read_current(spark, typed_table).select(
        "source_file", "line_number", "views"
    )
    assert_rows(
        typed_df, [("a", 1, 8), ("a", 2, 2), ("kafka:t", 1, 5), ("kafka:t", 1, 6)]
    )


def test_staging_latency_matches_rows_across_batches(
    spark, odd_dir, feed, table, run, tmp_path
):
    staged_feed = TopicProducer(tmp_path / "loads")

    def publish_batch(batch_pair):
        feed.add(batch_pair[0])
        staged_feed.add(batch_pair[1], "pageviews_raw")

    def start_query():
        staged_df = stream_parquet(
            spark, str(staged_feed.folder), SCHEMAS["pageviews_raw"]
        )
        return staging.watch_staging(spark, feed.topic, staged_df, table, run)

    source_batches = split_into_thirds(odd_dir, ARRIVAL_ORDER), split_into_thirds(
        odd_dir, "ingested_at", "pageviews_raw"
    )
    replay_with_restart(zip(*source_batches, strict=True), publish_batch, start_query)
    report_df = staging.build_latency_report(read_current(spark, table))
    assert_matches_sql(report_df, streams.STREAM_STAGING_LATENCY_SQL, odd_dir)


def test_funnel_counts_stay_up_to_date_across_batches(spark, odd_dir, feed, table, run):
    funnel_defs_df = read_table(spark, odd_dir, "funnel_defs")

    def start_query():
        edges_df = stream_parquet(spark, str(feed.folder), SCHEMAS["nav_edges"])
        return totals.refresh_funnels(edges_df, funnel_defs_df, table, run)

    batches = split_into_thirds(odd_dir, "edge_id", "nav_edges")
    for batch_group in (batches[:2], batches[2:]):
        replay_with_restart(
            batch_group,
            lambda batch: feed.add(batch, "nav_edges"),
            start_query,
            "replace_all",
        )
        expected_df = funnels.summarize_step_counts(
            funnel_defs_df, spark.read.parquet(str(feed.folder))
        )
        assert_rows(read_current(spark, table), collect_sorted_rows(expected_df))


def test_each_log_file_is_counted_once(spark, odd_dir, table, run, tmp_path):
    log_dir = tmp_path / "logs"
    hours = iter([13, 2, 7])

    def write_log_file(batch):
        hour = next(hours)
        path = write_gzip(
            log_dir / f"pageviews-20240130-{hour:02}0000.gz", [row[2] for row in batch]
        )
        # Later files have modification times months before the first and must still be counted.
        os.utime(path, (0, at_minute(hour * 50_000).timestamp()))

    replay_with_restart(
        split_into_thirds(odd_dir, "line_pos, source_file", "pageview_lines"),
        write_log_file,
        lambda: totals.watch_log_folder(spark, str(log_dir), table, run),
        "replace_all",
    )
    expected_df = traffic.compute_project_totals(
        logs.filter_records(text_files.read_lines(spark, str(log_dir)))
    )
    assert_rows(read_current(spark, table), collect_sorted_rows(expected_df))
    english_df = expected_df.filter("project = 'en'").select("files", "last_file_hour")
    assert_rows(english_df, [(3, at_minute(-11 * 60))])
