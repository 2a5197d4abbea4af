"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from footfall import cli
from footfall.sources.tables import read_current
from tests.comparison import assert_rows
from tests.odd_tables import at_minute, write_gzip


def run_cli(spark, *args):
    cli.execute(spark, cli.build_parser().parse_args(list(map(str, args))))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_matches_handler_signature_and_has_help(command, capsys):
    handler, _ = cli.COMMANDS[command]
    inspect.signature(handler).bind("spark", **dict.fromkeys(cli.parameters(command)))
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_named_query_prints_or_saves_result(spark, odd_dir, tmp_path, capsys):
    run_cli(spark, "query", "edge_overview", odd_dir)
    assert "2023-12-01" in capsys.readouterr().out
    run_cli(spark, "query", "edge_overview", odd_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_logs_are_published_to_topic_and_staged(spark, tmp_path, new_table, caplog):
    caplog.set_level("INFO", logger="footfall")
    table = new_table()
    topic_args = ["--topic-folder", tmp_path / "topic", "--topic", "views"]
    source = write_gzip(tmp_path / "hour.gz", ["en A 1 1", "en B 1 1", "en C 1 1"])
    run_cli(spark, "publish-logs", source, *topic_args, "--record-cap", 2)
    run_cli(
        spark, "stage-topic", table, *topic_args, "--checkpoint", tmp_path / "state"
    )
    assert_rows(
        read_current(spark, table).select("source_file"), [("kafka:views",)] * 2
    )
    assert "2 records sent" in caplog.text
    assert "'staged': 2, 'skipped': 0" in caplog.text


def test_duration_options_are_parsed_as_minutes(spark, feed, tmp_path, new_table):
    table = new_table()
    feed.send(("en", 0), ("en", 3))
    path_args = ["--topic-folder", feed.folder, "--checkpoint", tmp_path / "state"]
    run_cli(spark, "sessionize", table, *path_args, "--gap", 2, "--delay", 1)
    assert_rows(
        read_current(spark, table).select("session_start", "session_end"),
        [(at_minute(0), at_minute(2))],
    )


def test_long_reports_print_in_order_without_truncation(spark, odd_dir, capsys):
    run_cli(spark, "query", "recent_sessions", odd_dir)
    positions = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert positions == ["position", *map(str, range(1, 501))]


def test_reports_read_job_outputs(spark, tmp_path, new_table, capsys):
    def capture_output_rows(*args):
        capsys.readouterr()
        run_cli(spark, *args)
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]]

    dumps_dir = tmp_path / "dumps"
    edges_dir = tmp_path / "edges"
    write_gzip(dumps_dir / "en-2023-11.tsv.gz", ["Z\tB\tlink\t5", "A\tC\tlink\t9"])
    write_gzip(dumps_dir / "en-2023-12.tsv.gz", ["Z\tB\tlink\t7"])
    write_gzip(dumps_dir / "de-2023-12.tsv.gz", ["X\tY\tlink\t1"])
    run_cli(spark, "load-dumps", dumps_dir, edges_dir, "--root", dumps_dir)
    en_site_args = ("--edges", edges_dir, "--site", "en")
    assert capture_output_rows("query", "edge_month_movers", *en_site_args) == [
        ["2023-12-01", "gone", "1", "A", "C", "9", "0", "1"],
        ["2023-12-01", "up", "1", "Z", "B", "5", "7", "1"],
    ]
    assert [
        row[3] for row in capture_output_rows("query", "edge_preview", *en_site_args)
    ] == ["Z", "A", "Z"]
    candidates = capture_output_rows(
        "query", "funnel_candidate_pages", *en_site_args, "--month", "2023-11"
    )
    assert [row[:3] for row in candidates] == [["1", "C", "9"], ["2", "B", "5"]]
    assert capture_output_rows("monthly-reports", edges_dir)[-1][-5:] == [
        "2023-11-01",
        "0",
        "1",
        "1",
        "0",
    ]
    with pytest.raises(ValueError, match="Name a site"):
        run_cli(spark, "query", "edge_overview", "--edges", edges_dir)

    raw_table = new_table()
    session_table = new_table()
    for hour in (1, 2):
        write_gzip(
            tmp_path / "logs" / f"pageviews-20240131-0{hour}0000.gz",
            [f"en Home {hour} 9"],
        )
    log_args = (tmp_path / "logs", "--root", tmp_path)
    topic_args = ("--topic-folder", tmp_path / "topic")
    run_cli(spark, "stage-logs", *log_args, raw_table)
    run_cli(
        spark,
        "logs-to-sessions",
        *log_args,
        new_table(),
        session_table,
        tmp_path / "state",
        *topic_args,
    )
    table_args = ("--raw-table", raw_table, "--session-table", session_table)
    expected_row = ["logs/pageviews-20240131-010000.gz", "1", "en", "Home", "1"]
    assert (
        capture_output_rows("query", "raw_projection", *table_args)[0] == expected_row
    )
    assert expected_row in capture_output_rows("inspect-raw", raw_table)
    assert [
        row[2] for row in capture_output_rows("query", "load_audit", *table_args)
    ] == ["1", "1", "2", "1"]
    (latest_session,) = capture_output_rows("query", "latest_sessions", *table_args)
    assert latest_session[:2] + latest_session[4:] == ["1", "en", "1", "1", "9"]
    detail_rows = capture_output_rows(
        "session-detail", session_table, "--now", "2024-01-31T12:00"
    )
    assert detail_rows.count(latest_session) == 2 and detail_rows[-1] == [
        "table_rows: 1"
    ]


def test_model_raw_handles_appended_and_restaged_rows(spark, tmp_path, new_table):
    raw_table = new_table()
    typed_table = new_table()
    totals_table = new_table()
    for command, views in (("stage-logs", 1), ("restage-logs", 5)):
        source = write_gzip(tmp_path / "hour.gz", [f"en A {views} 1", "en B 2 1"])
        run_cli(spark, command, source, raw_table)
        run_cli(
            spark,
            "model-raw",
            raw_table,
            typed_table,
            totals_table,
            "--checkpoint",
            tmp_path / "state",
        )
        assert_rows(
            read_current(spark, totals_table).drop("load_day"),
            [("en", 2, views + 2, 2)],
        )
