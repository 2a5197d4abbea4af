"""Tests for the log and dump ingestion jobs. Inputs are synthetic, some deliberately malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from footfall.jobs import dumps, end_to_end, logs
from footfall.operators import dumps as dump_lines
from footfall.operators import logs as log_lines
from footfall.operators import messages, raw
from footfall.runtime import settings
from footfall.sources import text_files
from footfall.sources.tables import read_current
from footfall.sources.text_files import RootedSource
from footfall.sources.topics import FolderTopic
from tests.comparison import assert_rows, collect_sorted_rows
from tests.odd_tables import at_minute, write_gzip
from tests.plans import NO_BROADCAST_CONF, get_query_plan

EDGES = [
    "other-search\tHome\texternal\t100",
    "other-empty\tHome\texternal\t20",
    "other-external\tCart\texternal\t30",
    "other-internal\tPay\texternal\t30",
    "other-other\tHome\texternal\t7",
    "Home\tCart\tlink\t60",
    "Home\tCart\tother\t5",
    "Cart\tPay\tlink\t25",
    "Pay\tDone\tlink\t40",
    "Home\tother-other\tother\t11",
    "Cart\tother-other\tother\t35",
]
LOG = [
    "en Home 10 100",
    '"" Orphan 1 0',
    "",
    '"de" New   York City 3 30',
    "en Short 5",
    "en Bad x 7",
    '{"project":"en","page":"Home","views":"7","bytes":50,"extra":1.0}',
    '{"project":null,"title":"Alt","views":2,"bytes":"9"}',
    '{"views":4}',
    "12 Num -3 +20",
    "null",
    "42",
]


def make_rooted_path(folder):
    return RootedSource(str(folder), root=str(folder))


@pytest.fixture
def log_folder(tmp_path):
    write_gzip(tmp_path / "logs" / "hour.gz", LOG)
    return make_rooted_path(tmp_path / "logs")


def get_section_rows(rows, section):
    return [row[2:] for row in rows if row[0] == section]


def test_source_file_is_consistent_across_dir_file_and_glob_paths(spark, tmp_path):
    root = tmp_path / "in box"
    path = write_gzip(root / "feed 1" / "a+b%20c.gz", ["x"])
    for source in map(
        str, (root, root / "feed 1", path, tmp_path / "*" / "*" / "*.gz")
    ):
        assert (
            text_files.read_lines(spark, source).first().source_file == f"file:{path}"
        )
        rooted_df = text_files.read_lines(spark, RootedSource(source, str(root)))
        assert rooted_df.first().source_file == "feed 1/a+b%20c.gz"


def test_restaging_is_idempotent_and_preserves_other_feeds(spark, tmp_path, new_table):
    table = new_table()
    paths = [
        write_gzip(tmp_path / feed / "hour.gz", [f"{feed} Home 1 1"]) for feed in "ab"
    ]
    logs.stage_logs(spark, str(tmp_path / "a"), table)
    for source in (tmp_path / "b", paths[0], tmp_path):
        logs.restage_logs(spark, str(source), table)
        assert_rows(
            raw.select_pageview_fields(read_current(spark, table)).select("project"),
            [("a",), ("b",)],
        )


def test_line_order_is_preserved_across_splits_and_part_files(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("".join(f"{n}\n \n" for n in range(1, 3001)))
    for part in range(3):
        lines = [str(n) for n in range(100 * part + 1, 100 * part + 101)]
        write_gzip(tmp_path / "source_file=big%2Fone.gz" / f"part-{part}.gz", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        lines = text_files.read_numbered_lines(
            spark, make_rooted_path(tmp_path), log_lines.has_content()
        )
    line_counts = {"plain.txt": 3000, "big/one.gz": 300}
    assert_rows(
        lines,
        [
            (f, n, str(n))
            for f, count in line_counts.items()
            for n in range(1, count + 1)
        ],
    )


def test_large_gzip_file_is_repartitioned_for_parsing(
    spark, tmp_path, monkeypatch, small_blocks
):
    monkeypatch.setattr(text_files, "_TOLERATED_BYTES", 100)
    monkeypatch.setattr(text_files, "_TOLERATED_LINES", 100)
    input_lines = [str(number) for number in range(500)]
    source = write_gzip(tmp_path / "large.gz", input_lines)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for lines_df in (
            text_files.read_lines(spark, source),
            text_files.read_numbered_lines(spark, source, log_lines.has_content()),
        ):
            rows = sorted(
                lines_df.selectExpr("*", "spark_partition_id() AS task").collect()
            )
            assert [row.line_text for row in rows] == input_lines
            assert len({row.task for row in rows}) == 3


@pytest.mark.parametrize(
    "job", [logs.profile_logs, logs.read_logs, dumps.navigation_dashboard]
)
def test_missing_source_raises(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent.gz"))


@pytest.mark.parametrize("job", [logs.profile_logs, dumps.read_dumps])
def test_row_limit_must_be_positive(spark, log_folder, job):
    with pytest.raises(ValueError, match="must be positive"):
        job(spark, log_folder, 0)


def test_profile_logs(spark, log_folder):
    rows = collect_sorted_rows(logs.profile_logs(spark, log_folder))
    assert get_section_rows(rows, "records") == [(None, 7)]
    completeness = {"project": 600 / 7, "page": 500 / 7, "views": 100, "bytes": 600 / 7}
    assert get_section_rows(rows, "completeness") == list(completeness.items())
    assert get_section_rows(rows, "project") == [
        (None, 3),
        ("en", 2),
        ("de", 1),
        ("12", 1),
    ]
    assert get_section_rows(rows, "bytes") == [(None, 200 / 7)]
    pages = [row[1:3] for row in rows if row[0] == "page"]
    assert pages == [(1, "Home"), (3, "Orphan"), (4, "New York City"), (5, "Num")]


def test_record_limit_applies_across_files_in_order(
    spark, tmp_path, log_folder, small_blocks
):
    write_gzip(tmp_path / "logs" / "earlier.gz", ["en First 1 1", "junk"])
    (tmp_path / "logs" / "later.gz").write_bytes(b"not gzip, so opening it would fail")
    lines_df = logs.read_logs(spark, log_folder, record_cap=5).select(
        "source_file", "line_number"
    )
    second_file_rows = [("hour.gz", number) for number in range(1, 7)]
    assert_rows(lines_df, [("earlier.gz", 1), ("earlier.gz", 2), *second_file_rows])
    assert get_section_rows(
        collect_sorted_rows(logs.profile_logs(spark, log_folder, 5)), "records"
    ) == [(None, 5)]


def test_publishing_assigns_message_keys_and_contiguous_offsets(
    spark, tmp_path, log_folder, caplog, monkeypatch
):
    monkeypatch.setattr(
        "footfall.sources.topics.end_offsets", lambda _: pytest.fail("a scan")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    assert logs.publish_logs(spark, log_folder, topic, quarantine=quarantine_path) == (
        11,
        7,
        4,
    )
    assert spark.read.parquet(quarantine_path).count() == 4
    assert "hour.gz, line 4, as too_few_fields: en Short 5" in caplog.text
    published = {
        row[1]: row[2:4]
        for row in collect_sorted_rows(
            messages.decode_published_records(topic.read(spark))
        )
    }
    keys = [key for key, _ in published.values()]
    assert keys == ["Home", "Orphan", "New York City", "Home", "Alt", None, "Num"]
    assert json.loads(published[2][1]) == {
        "project": None,
        "page": "Orphan",
        "views": 1,
        "bytes": 0,
    }
    assert published[6][1] == LOG[6]

    assert logs.publish_logs(spark, log_folder, topic, record_cap=4) == (6, 4, 2)
    topic_rows = collect_sorted_rows(
        topic.read(spark).select("msg_partition", "msg_offset", "msg_key")
    )
    assert len(topic_rows) == 11
    assert len({partition for partition, _, key in topic_rows if key == b"Home"}) == 1
    for partition in range(3):
        offsets = [
            offset
            for msg_partition, offset, _ in topic_rows
            if msg_partition == partition
        ]
        assert offsets == list(range(len(offsets)))


def test_offset_assignment_for_large_batch_is_split_across_tasks(
    spark, tmp_path, small_blocks
):
    topic = FolderTopic(str(tmp_path / "topic"))
    with settings(spark, NO_BROADCAST_CONF):
        logs.publish_logs(
            spark, write_gzip(tmp_path / "hour.gz", ["en Home 1 1"] * 100), topic
        )
    published_df = spark.read.parquet(topic.path)
    assert (
        published_df.groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )
    line_number = F.map_from_entries("headers")["line_number"].cast("string")
    assert_rows(
        published_df.select("msg_offset", line_number),
        [(n, str(n + 1)) for n in range(100)],
    )


def test_publishing_preserves_custom_headers(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    lines_df = spark.sql(
        "SELECT 'hour.gz' AS source_file, 1L AS line_number, 'en Home 2 3' line_text"
    )
    custom_header = F.struct(F.lit("feed").alias("key"), F.lit(b"west").alias("value"))
    encoded_df = messages.encode(messages.keyed(lines_df), F.lit(at_minute(0)))
    topic.publish(
        encoded_df.withColumn("headers", F.array_append("headers", custom_header))
    )
    headers = dict(topic.read(spark).first().headers)
    assert headers == {"source_file": b"hour.gz", "line_number": b"1", "feed": b"west"}


def test_compare_ingestion_paths_does_not_sort_raw_rows(spark):
    home_json = '{"project":"en","page":"Home","views":"2.5"}'
    raw_rows = [
        *[(home_json, "a.gz", 1, "direct")] * 2,
        ('{"project":null,"page":"Cart","views":4}', "a.gz", 5, "direct"),
        (None, "b.gz", None, "direct"),
        (home_json, "kafka:views", 9, "batch-0"),
        ("[]", None, 3, "batch-0"),
    ]
    rejected_rows = [
        ("a.gz", 4, "a"),
        ("a.gz", 2, "z" * 101),
        ("c.gz", 1, None),
        ("c.gz", 2, "b"),
    ]
    comparison_df = end_to_end.compare_ingestion_paths(
        spark.createDataFrame([("a.gz",), ("a.gz",), ("d.gz",)], "source_file string"),
        spark.createDataFrame(
            raw_rows,
            "raw string, source_file string, line_number bigint, load_id string",
        ),
        spark.createDataFrame(
            rejected_rows, "source_file string, line_number bigint, line_text string"
        ),
    )
    assert_rows(
        comparison_df,
        [
            ("file", "a.gz", 3, 1, 2, 10, 2, 5, "z" * 100),
            ("file", "b.gz", 1, 0, 0, 0, 0, None, None),
            ("file", "c.gz", 0, 0, 0, 0, 2, None, None),
            ("file", "d.gz", 0, 0, 0, 0, 0, None, None),
            ("topic", None, 2, 1, 1, 3, 4, None, None),
        ],
    )
    sort_nodes = [
        node for node in get_query_plan(comparison_df).split("\n\n") if ") Sort" in node
    ]
    assert sort_nodes and not any("page#" in node for node in sort_nodes)


def test_staging_appends_duplicates_and_restaging_overwrites(
    spark, tmp_path, log_folder, new_table
):
    table = new_table()

    def count_rows_by_file():
        return collect_sorted_rows(
            read_current(spark, table).groupBy("source_file").count()
        )

    write_gzip(tmp_path / "logs" / "other.gz", ["en Other 1 1"])
    load_result = logs.stage_logs(spark, log_folder, table)
    staged_df = read_current(spark, table)
    assert load_result.rows == 8
    assert_rows(
        staged_df.select("ingested_at").distinct(), [(load_result.ingested_at,)]
    )
    assert ("hour.gz", None, 6, 5, "en", "Home", None, 50) in collect_sorted_rows(
        raw.to_typed_rows(staged_df)
    )

    logs.stage_logs(spark, log_folder, table)
    assert count_rows_by_file() == [("hour.gz", 14), ("other.gz", 2)]
    assert_rows(
        raw.deduplicate_replays(read_current(spark, table)).select("copies"), [(2,)] * 8
    )

    write_gzip(tmp_path / "logs" / "other.gz", ["<html>"])
    for removed_count in (14, 7):
        assert_rows(
            logs.restage_logs(spark, log_folder, table),
            [
                ("hour.gz", "replaced", removed_count, 7, 9, 17),
                ("other.gz", "kept", 0, 2, 1, 2),
            ],
        )


def test_staging_distinguishes_integers_from_decimals(spark, tmp_path, new_table):
    table = new_table()
    source = write_gzip(
        tmp_path / "mixed.gz", ['{"views":7}', '{"views":2.5}', '{"views":4.0}']
    )
    logs.stage_logs(spark, source, table)
    typed_df = raw.to_typed_rows(read_current(spark, table)).select(
        "line_number", "views"
    )
    assert_rows(typed_df, [(1, 7), (2, None), (3, None)])


def test_all_rejects_are_quarantined_without_truncation(spark, tmp_path):
    lines = [f"{n} {'x' * 200}" for n in range(5)]
    parsed_df = logs.read_logs(spark, write_gzip(tmp_path / "bad.gz", lines))
    assert logs.quarantine_rejects(parsed_df, str(tmp_path / "quarantine")).count() == 3
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop(
        "source_file"
    )
    assert_rows(
        quarantined_df, [(n, "too_few_fields", line) for n, line in enumerate(lines, 1)]
    )


def test_dump_failures_are_isolated_per_file_and_reload_overwrites(spark, tmp_path):
    source = tmp_path / "dumps"
    target = str(tmp_path / "edges")
    write_gzip(source / "a.gz", ['"Hi"_there\tNaN\t\t+5', "", "null\t a\\\tlink\t0"])
    write_gzip(source / "b.gz", [*EDGES, "Home\tCart\tlink\t1.5"])
    loaded = dumps.load_dumps(spark, make_rooted_path(source), target)
    assert_rows(loaded.failed, [("b.gz", 1)])
    expected_edges = [
        ("a.gz", '"Hi"_there', "NaN", None, 5),
        ("a.gz", "null", " a\\", "link", 0),
    ]
    assert_rows(loaded.edges, expected_edges)

    write_gzip(source / "a.gz", EDGES[:1])
    write_gzip(source / "b.gz", EDGES)
    reloaded = dumps.load_dumps(spark, make_rooted_path(source), target).edges
    assert_rows(reloaded.groupBy("source_file").count(), [("a.gz", 1), ("b.gz", 11)])

    write_gzip(source / "a.gz", ["junk"])
    reloaded = dumps.load_dumps(spark, make_rooted_path(source), target)
    assert_rows(reloaded.failed, [("a.gz", 1)])
    assert_rows(reloaded.edges.groupBy("source_file").count(), [("b.gz", 11)])
    assert dumps.read_stored_edges(spark, target).count() == 12


def test_validation_covers_lines_beyond_row_limit(spark, tmp_path):
    source = write_gzip(tmp_path / "dump.gz", [*EDGES[:2], "junk"])
    assert dumps.navigation_dashboard(spark, source, row_cap=2).isEmpty()


def test_dump_is_not_reread_after_validation(spark, tmp_path):
    validated = dumps.read_dumps(spark, write_gzip(tmp_path / "dump.gz", EDGES))
    (tmp_path / "dump.gz").write_bytes(b"no longer gzip, so reading it would fail")
    assert (validated.edges.count(), validated.failed.count()) == (11, 0)


def test_cache_is_keyed_by_source_and_stores_only_full_loads(spark, tmp_path):
    def load_and_count(folder, row_cap=None):
        source = make_rooted_path(tmp_path / folder)
        cache_dir = str(tmp_path / "cache")
        edges_df = dumps.load_cached(spark, source, cache_dir, row_cap)
        return collect_sorted_rows(
            edges_df.groupBy("source_file", "from_cache").count()
        )

    write_gzip(tmp_path / "one" / "dump.gz", EDGES)
    write_gzip(tmp_path / "two" / "dump.gz", EDGES[:4])
    assert load_and_count("one") == [("dump.gz", False, 11)]
    assert load_and_count("two", row_cap=2) == [("dump.gz", False, 2)]
    assert load_and_count("two") == [("dump.gz", False, 4)]
    assert load_and_count("two", row_cap=3) == [("dump.gz", False, 3)]

    (tmp_path / "one" / "dump.gz").write_bytes(
        b"no longer gzip, so reading it would fail"
    )
    write_gzip(tmp_path / "one" / "new [1].gz", EDGES[:1])
    assert load_and_count("one") == [("dump.gz", True, 11), ("new [1].gz", False, 1)]


def test_stage_dumps_skips_invalid_lines_without_renumbering(
    spark, tmp_path, new_table
):
    table = new_table()
    source = write_gzip(
        tmp_path / "dump.gz", ["prev\tcurr\ttype\tn", "", "007\t\tlink\t3"]
    )
    assert dumps.stage_dumps(spark, source, table).rows == 1
    staged_df = read_current(spark, table)
    assert_rows(
        dump_lines.from_raw_rows(staged_df),
        [(f"file:{source}", 2, "007", None, "link", 3)],
    )
    assert raw.to_typed_rows(staged_df).first().members == 4


def test_navigation_dashboard(spark, tmp_path):
    source = write_gzip(tmp_path / "dump.gz", EDGES)
    rows = collect_sorted_rows(
        dumps.navigation_dashboard(spark, source).drop("source_file")
    )
    assert [row[-1] for row in get_section_rows(rows, "overview")] == [11, 5, 8, 363]
    assert get_section_rows(rows, "entry") == [
        ("Home", None, 120),
        ("Cart", None, 30),
        ("Pay", None, 30),
    ]
    assert get_section_rows(rows, "dropoff") == [("Cart", None, 35), ("Home", None, 11)]
    assert get_section_rows(rows, "transition")[:2] == [
        ("other-search", "Home", 100),
        ("Home", "Cart", 60),
    ]
    assert get_section_rows(rows, "funnel") == [
        ("Home", "Cart", 65),
        ("Cart", "Pay", 25),
    ]
    assert get_section_rows(rows, "completions") == [(None, None, 25)]


@pytest.mark.parametrize(
    ("row_cap", "steps", "counts", "completions"),
    [
        (None, ["Home", "Cart", "Pay", "Done"], [65, 25, 40], 25),
        (None, ["Home", "Pay", "Done"], [0, 40], 0),
        (None, ["Home"], [], 0),
        (6, ["Home", "Cart"], [60], 60),
    ],
)
def test_custom_funnel_steps(spark, tmp_path, row_cap, steps, counts, completions):
    source = write_gzip(tmp_path / "dump.gz", EDGES)
    dashboard_df = dumps.navigation_dashboard(
        spark, source, row_cap, steps, str(tmp_path / "cache")
    )
    rows = collect_sorted_rows(dashboard_df.drop("source_file"))
    assert [row[-1] for row in get_section_rows(rows, "funnel")] == counts
    assert get_section_rows(rows, "completions") == [(None, None, completions)]


def test_end_to_end_pipeline_resumes_from_checkpoint(spark, tmp_path, new_table):
    pipeline_args = (
        FolderTopic(str(tmp_path / "topic")),
        new_table(),
        new_table(),
        str(tmp_path / "state"),
    )
    first_file = write_gzip(tmp_path / "pageviews-20240131-000000.gz", LOG)
    assert (
        not end_to_end.logs_to_sessions(spark, first_file, *pipeline_args)
        .filter("sessions > 0")
        .count()
    )

    second_file = write_gzip(
        tmp_path / "pageviews-20240131-010000.gz", ["en Later 1 1"]
    )
    assert_rows(
        end_to_end.logs_to_sessions(spark, second_file, *pipeline_args),
        [
            (None, 3, 0, 0, 0, 0, None),
            ("12", 1, 1, 1, -3, 20, at_minute(10)),
            ("de", 1, 1, 1, 3, 30, at_minute(10)),
            ("en", 3, 1, 2, 10, 150, at_minute(10)),
        ],
    )
