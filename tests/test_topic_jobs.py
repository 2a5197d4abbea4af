"""Batch jobs on topics, and the parts of the Kafka adapter that can be tested without a broker.

The test messages are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from footfall.jobs import raw, topic
from footfall.operators import messages
from footfall.plans import topic as plans
from footfall.sources import topics
from footfall.sources.datasets import read_table
from footfall.sources.tables import read_current
from tests.comparison import assert_rows, collect_sorted_rows
from tests.odd_tables import at_minute
from tests.plans import count_input_rows
from tests.topics import TopicProducer

MESSAGES = [
    (
        b"k",
        b'{"project":"en",\n"views":1.0,"page":null}',
        "views",
        0,
        0,
        at_minute(0),
        at_minute(0),
    ),
    (
        b"",
        b'"{\\"project\\":\\"de\\",\\"views\\":4}"',
        "views",
        1,
        0,
        at_minute(1),
        at_minute(1),
    ),
    (b"\xff", b'"hello"', "views", 1, 1, at_minute(2), at_minute(2)),
    (None, b"null", "views", 1, 2, at_minute(3), at_minute(3)),
    (b"k", b"{bad", "views", 2, 0, at_minute(-1), at_minute(-1)),
]


@pytest.fixture
def stored(feed):
    feed.add(MESSAGES)
    return feed.topic


def read_exported_records(export_dir):
    lines = (
        line
        for path in export_dir.glob("*.jsonl/topic=views/part-*")
        for line in path.open()
    )
    return sorted(map(json.loads, lines), key=lambda record: record["timestamp"])


def test_export_preserves_nulls_and_overwrites_previous_export(spark, stored, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "notes.txt").touch()
    report = topic.export_topic(spark, stored, str(export_dir))
    assert report[1:] == (4, [("views", 0), ("views", 1), ("views", 2)])
    records = read_exported_records(export_dir)
    assert {tuple(record) for record in records} == {
        ("partition", "offset", "timestamp", "key", "value")
    }
    assert [record["key"] for record in records] == ["k", None, None, None]
    assert [record["value"] for record in records] == [
        json.loads(m[1]) for m in MESSAGES[:4]
    ]

    assert (
        topic.export_topic(spark, stored, str(export_dir), message_cap=2).messages == 2
    )
    assert read_exported_records(export_dir) == records[:2]
    assert (
        topic.export_topic(
            spark, stored, str(export_dir), {"views": {0: 1, 1: 2}}
        ).messages
        == 1
    )
    assert read_exported_records(export_dir) == records[3:]
    assert topic.export_topic(spark, stored, str(export_dir), "latest")[1:] == (0, [])
    assert read_exported_records(export_dir) == []
    assert (export_dir / "notes.txt").exists()


def test_merge_inserts_only_missing_rows(spark, stored, new_table):
    table = new_table()
    for max_messages, expected_inserts in ((1, 1), (None, 1), (None, 0)):
        report_df = raw.merge_topic(spark, stored, table, max_messages)
        assert report_df.agg(F.sum("inserted")).first()[0] == expected_inserts
    staged_df = read_current(spark, table).select(
        "source_file", "source_partition", "line_number"
    )
    assert_rows(staged_df, [("kafka:views", 0, 0), ("kafka:views", 1, 0)])


def test_second_resume_consumes_no_messages(spark, odd_dir, tmp_path):
    first_run_df, second_run_df = (
        plans.topic_resume_from_offsets(spark, odd_dir, str(tmp_path / "commits"))
        for _ in range(2)
    )
    assert not first_run_df.filter("consumed > 0").isEmpty()
    assert (
        second_run_df.filter("consumed = 0 AND stored_offset IS NOT NULL").count()
        == first_run_df.count()
    )


@pytest.mark.parametrize(
    ("policy", "backlog"), [("earliest", [(0,), (1,)]), ("latest", [])]
)
def test_consumer_group_commits_only_processed_offsets(
    spark, feed, tmp_path, policy, backlog
):
    def consume():
        return topic.consume(
            spark, feed.topic, "audit", str(tmp_path / "commits"), policy
        )

    feed.send(("en", 0), ("en", 1))
    with consume() as unread_df:
        assert_rows(unread_df.select("msg_offset"), backlog)

    feed.send(("en", 2))
    with pytest.raises(ZeroDivisionError), consume():
        raise ZeroDivisionError
    for expected in ([(2,)], []):
        with consume() as unread_df:
            assert_rows(unread_df.select("msg_offset"), expected)


def test_consumer_group_exports_each_record_once_and_reads_only_new_offsets(
    spark, feed, tmp_path, monkeypatch
):
    export_dir = tmp_path / "export"
    starting_offsets = []
    original_read = topics.FolderTopic.read

    def spy_read(self, spark, start):
        starting_offsets.append(start)
        return original_read(self, spark, start)

    def export(group="audit", **options):
        paths = str(export_dir / group), str(tmp_path / "commits")
        return collect_sorted_rows(
            topic.export_for_group(spark, feed.topic, group, *paths, **options)
        )

    monkeypatch.setattr(topics.FolderTopic, "read", spy_read)
    feed.send(("en", 0), ("en", 1))
    assert export() == [("views", 0, None, 2, 0, 2, 2)]
    assert export() == []
    feed.send(("en", 2))
    assert export(no_commit=True) == [("views", 0, 2, 3, 0, 1, 1)]
    feed.add([(None, b"{bad", "views", 0, 7, at_minute(3), at_minute(3))])
    assert export() == [("views", 0, 2, 8, 1, 1, 1)]
    assert [
        record["offset"] for record in read_exported_records(export_dir / "audit")
    ] == [0, 1, 2]
    assert starting_offsets == ["earliest", *[{"views": {0: 2}}] * 3]
    assert export("other") == [("views", 0, None, 8, 1, 3, 3)]


def test_resumed_export_scans_consumed_messages_at_most_once(spark, tmp_path):
    feed = TopicProducer(tmp_path / "views 100% +é")
    reports = []

    def export():
        paths = str(tmp_path / "export"), str(tmp_path / "commits")
        reports.append(
            collect_sorted_rows(
                topic.export_for_group(spark, feed.topic, "audit", *paths)
            )
        )

    feed.send(*[("en", 0)] * 1000)
    export()
    feed.send(("en", 1))
    assert count_input_rows(spark, export) < 1100
    assert count_input_rows(spark, export) < 1100
    assert reports[1:] == [[("views", 0, 1000, 1001, 0, 1, 1)], []]


@pytest.mark.parametrize(
    ("start", "backlog"),
    [("earliest", [("views", 0, None, 2, 1, 2, 6)]), ("latest", [])],
)
def test_export_counts_duplicates_and_skips_invalid_positions(
    spark, feed, tmp_path, start, backlog
):
    def export(*positions):
        feed.add(
            [
                (None, b'{"views":3}', *position, at_minute(0), at_minute(0))
                for position in positions
            ]
        )
        paths = str(tmp_path / "export"), str(tmp_path / "commits")
        return topic.export_for_group(spark, feed.topic, "audit", *paths, start)

    invalid_positions = [
        (None, 0, 5),
        ("views", None, 5),
        ("views", 0, None),
        ("views", 1, -9),
    ]
    feed.add([(None, None, "views", 0, 1, at_minute(0), at_minute(0))])
    assert_rows(
        export(*invalid_positions, ("views", 0, -1), ("views", 0, 0), ("views", 0, 0)),
        backlog,
    )
    assert_rows(
        export(
            *invalid_positions,
            (None, 0, 6),
            ("views", 0, 0),
            ("views", 0, 2),
            ("views", 1, -5),
        ),
        [("views", 0, 2, 3, 0, 1, 3), ("views", 1, -8, -4, 0, 1, 3)],
    )


def test_dead_letters_and_valid_events_account_for_all_messages(
    spark, odd_dir, tmp_path
):
    plans.topic_dead_letters(spark, odd_dir, str(tmp_path / "quarantine"))
    messages_df = read_table(spark, odd_dir, "topic_messages")
    columns = [*messages.POSITION_COLUMNS, "msg_key", "msg_value"]
    dead_letters_df = spark.read.parquet(str(tmp_path / "quarantine")).select(*columns)
    valid_df = messages.parse_events(messages_df, "msg_key", "msg_value").select(
        *columns
    )
    assert_rows(
        dead_letters_df.union(valid_df),
        collect_sorted_rows(messages_df.select(*columns)),
    )


def test_read_raises_on_invalid_starting_offsets(spark, stored):
    with pytest.raises(ValueError, match="earliest"):
        stored.read(spark, "beginning")


def test_kafka_options():
    kafka_topic = topics.KafkaTopic(
        "broker.example:9092", "views", {"security.protocol": "SSL"}
    )
    client_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    assert kafka_topic.source_options(
        {"views": {0: 5}}, tasks=64, batch_size=500
    ) == client_options | {
        "subscribe": "views",
        "includeHeaders": "true",
        "minPartitions": "64",
        "startingOffsets": '{"views": {"0": 5}}',
        "maxOffsetsPerTrigger": "500",
    }
    assert kafka_topic.source_options("latest", tasks=1)["startingOffsets"] == "latest"
    assert kafka_topic.sink_options() == client_options | {
        "topic": "views",
        "kafka.acks": "all",
        "kafka.linger.ms": "50",
    }


def test_records_round_trip_through_kafka_schemas(spark):
    lines_df = spark.sql(
        "SELECT 'hour.gz' AS source_file, 1L AS line_number, 'en Home 2 3' line_text"
    )
    sent_df = topics.to_kafka(
        messages.encode(messages.keyed(lines_df), F.lit(at_minute(0)))
    )
    kafka_metadata = {
        "topic": "views",
        "partition": 2,
        "offset": 2**33,
        "timestamp": at_minute(5),
    }
    received_df = topics.from_kafka(
        sent_df.withColumns({k: F.lit(v) for k, v in kafka_metadata.items()})
    )
    assert_rows(
        messages.parse_events(received_df),
        [("views", 2, 2**33, at_minute(0), "en", "Home", 2, 3)],
    )
    assert_rows(received_df.select("arrived_at"), [(at_minute(5),)])
    assert collect_sorted_rows(messages.decode_published_records(received_df))[0][
        :3
    ] == ("hour.gz", 1, "Home")
