"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs import dumps, end_to_end, logs, raw, sessions, topic
from footfall.operators.sessions import GAP, WATERMARK_DELAY
from footfall.plans.catalog import discover_queries
from footfall.runtime import build_session
from footfall.sources.datasets import TableOverrides
from footfall.sources.tables import RawTable, SessionTable
from footfall.sources.text_files import RootedSource
from footfall.sources.topics import FolderTopic, KafkaTopic, Topic
from footfall.streaming import (
    modelled,
    resends,
    silences,
    staging,
    totals,
    upserts,
    windows,
)
from footfall.streaming.runs import RunConfig, await_all
from footfall.streaming.sessions import capture_late_events, sessionize_topic


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str | None = None,
    edges: str | None = None,
    site: str | None = None,
    month: date | None = None,
    raw_table: str | None = None,
    session_table: str | None = None,
    topic_folder: str | None = None,
    **options: object,
) -> DataFrame:
    """Run a named query against a data directory, stored job outputs, or both."""
    query = discover_queries()[name]
    for option in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"The query {name} takes no --{option}")
    table_sources = {
        "nav_edges": edges and dumps.read_site_edges(spark, edges, site, month),
        "pageviews_raw": raw_table and RawTable(raw_table).read(spark),
        "session_metrics": session_table and SessionTable(session_table).read(spark),
        "topic_messages": topic_folder,
    }
    overrides = {
        table: source for table, source in table_sources.items() if source is not None
    }
    return query(spark, TableOverrides(overrides, data_dir), **options)


# Maps each command to its handler and the arguments it takes after the SparkSession. Prefixing a
# normally required argument with "--" makes it optional.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "query": (
        run_query,
        "name data_dir edges site month --raw_table --session_table topic_folder output now day",
    ),
    "load-dumps": (dumps.load_dumps, "source target dated_only"),
    "monthly-reports": (dumps.monthly_reports, "target"),
    "stage-dumps": (dumps.stage_dumps, "source table_name"),
    "navigation-dashboard": (dumps.navigation_dashboard, "source row_cap steps cache"),
    "profile-logs": (logs.profile_logs, "source record_cap"),
    "publish-logs": (logs.publish_logs, "source topic record_cap --quarantine"),
    "stage-logs": (logs.stage_logs, "source table_name"),
    "restage-logs": (logs.restage_logs, "source table_name"),
    "watch-logs": (totals.watch_log_folder, "folder table_name file_run"),
    "export-topic": (topic.export_topic, "topic target start message_cap"),
    "export-group": (
        topic.export_for_group,
        "topic group target commit_log start no_commit",
    ),
    "stage-topic": (staging.stage_topic, "topic table_name run"),
    "merge-topic": (raw.merge_topic, "topic table_name message_cap"),
    "inspect-raw": (raw.inspect, "raw_table limit"),
    "compact-raw": (raw.compact_batches, "raw_table age"),
    "model-raw": (
        modelled.model_raw_table,
        "raw_table table_name totals_table file_run",
    ),
    "sessionize": (sessionize_topic, "topic table_name run gap delay late_table"),
    "late-events": (capture_late_events, "topic table_name run gap delay"),
    "upsert-sessions": (upserts.upsert_sessions, "topic table_name run gap"),
    "hourly-traffic": (windows.hourly_traffic, "topic table_name run delay"),
    "sliding-top-pages": (windows.sliding_top_pages, "topic table_name run delay"),
    "drop-resends": (resends.drop_resends, "topic table_name run"),
    "silence-alerts": (silences.alert_on_silence, "topic table_name run delay"),
    "backfill-sessions": (sessions.backfill, "raw_table session_table gap before"),
    "rebuild-sessions": (
        sessions.rebuild,
        "topic session_table checkpoints empty_first seed_from before batch_size gap delay",
    ),
    "compact-sessions": (sessions.compact_batches, "session_table age"),
    "session-dashboard": (sessions.session_dashboard, "session_table hours limit now"),
    "session-detail": (sessions.session_detail, "session_table hours limit now"),
    "logs-to-sessions": (
        end_to_end.logs_to_sessions,
        "source topic raw_table session_table checkpoints batch_size",
    ),
    "load-check": (
        end_to_end.load_both_ways,
        "source topic raw_table checkpoints quarantine",
    ),
}

_REQUIRED_ARGS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"nargs": "?", "help": "a folder of <table>.parquet"},
    "source": {"help": "a text file, a folder of them or a pattern"},
    "folder": {"help": "the folder in which log files arrive"},
    "target": {"help": "the folder of the stored dumps or exports"},
    "table_name": {"help": "the table to write, created if missing"},
    "raw_table": {"help": "the raw table's name"},
    "session_table": {"help": "the session table's name"},
    "totals_table": {"help": "the table of daily totals, created if missing"},
    "group": {"help": "the consumer group's name"},
    "commit_log": {"help": "a shared folder for the offsets of consumer groups"},
    "quarantine": {"help": "a new folder for the rejected lines"},
    "checkpoints": {"help": "a shared folder for the streams' checkpoints"},
}
_OPTIONAL_ARGS = {
    "root": {
        "help": "name files by their path under this folder, not by their full path"
    },
    "edges": {"help": "a folder that load-dumps has filled, to read as nav_edges"},
    "site": {"help": "the site to take from --edges"},
    "month": {
        "type": _parse_month,
        "help": "the one dump to take from --edges, such as 2023-11",
    },
    "topic_folder": {"help": "a folder of stored messages, to read as topic_messages"},
    "dated_only": {
        "action": "store_true",
        "help": "refuse names without -YYYY-MM.tsv.gz",
    },
    "no_commit": {
        "action": "store_true",
        "help": "leave the group's offsets as they are",
    },
    "age": {"type": _parse_hours, "help": "hours after which a batch is old (6)"},
    "row_cap": {"type": int, "help": "use only so many rows of each dump"},
    "record_cap": {"type": int, "help": "stop after so many records"},
    "message_cap": {"type": int, "help": "stop after so many messages"},
    "steps": {
        "nargs": "+",
        "help": "the funnel; by default the three most visited names",
    },
    "cache": {"help": "a folder that keeps full loads as Parquet"},
    "start": {
        "choices": ["earliest", "latest"],
        "help": "where to begin; by default earliest",
    },
    "gap": {
        "type": _parse_minutes,
        "help": f"minutes of inactivity that end a session ({GAP})",
    },
    "delay": {
        "type": _parse_minutes,
        "help": f"minutes that the watermark trails ({WATERMARK_DELAY})",
    },
    "late_table": {"help": "a table that keeps the events which come too late"},
    "before": {
        "type": _parse_timestamp,
        "help": "use only rows staged before this ISO time",
    },
    "empty_first": {"action": "store_true", "help": "empty the session table first"},
    "seed_from": {
        "metavar": "RAW_TABLE",
        "help": "backfill from this table before streaming",
    },
    "hours": {"type": int, "help": "the lookback (24)"},
    "limit": {"type": int, "help": "the most rows to cover; 0 takes all sessions"},
    "now": {
        "type": _parse_timestamp,
        "help": "the ISO time that a report takes for the present",
    },
    "day": {"type": _parse_timestamp, "help": "the ISO date to forecast"},
    "output": {
        "help": "where a query that writes a table keeps it; by default in scratch"
    },
    "batch_size": {
        "type": int,
        "help": "the most messages, or else files, per micro-batch",
    },
    "interval": {
        "type": _parse_seconds,
        "help": "keep running, with a batch every so many seconds",
    },
}
_RUN_OPTIONS = ("start", "batch_size", "interval")


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Omitted options fall back to the handler's defaults."""
    parser = ArgumentParser(
        prog="footfall", description="Web-traffic analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_spec) in COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for arg_name in arg_spec.split():
            _add_argument(subparser, arg_name)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write result rows there as Parquet"
        )
    return parser


def _add_argument(parser: ArgumentParser, name: str) -> None:
    if name == "topic":
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--bootstrap", help="the Kafka brokers")
        source_group.add_argument(
            "--topic-folder", help="a folder of stored messages, in place of Kafka"
        )
        parser.add_argument(
            "--topic", default="pageviews", help="the topic's name (pageviews)"
        )
    elif name in ("run", "file_run"):
        parser.add_argument(
            "--checkpoint", required=True, help="a shared folder for progress"
        )
        for option in _RUN_OPTIONS:
            if name == "run" or option != "start":
                _add_argument(parser, option)
    elif name in _REQUIRED_ARGS:
        parser.add_argument(name, **_REQUIRED_ARGS[name])
        if name == "source":
            _add_argument(parser, "root")
    else:
        name = name.removeprefix("--")
        parser.add_argument(
            f"--{name.replace('_', '-')}", **(_REQUIRED_ARGS | _OPTIONAL_ARGS)[name]
        )


def parameters(command: str) -> list[str]:
    """Return the keyword argument names passed to a command's handler."""
    names = COMMANDS[command][1].split()
    return [name.removeprefix("--").removeprefix("file_") for name in names]


def _get_provided_options(
    options: Namespace, names: Sequence[str]
) -> dict[str, object]:
    return {name: getattr(options, name) for name in names if name in options}


def _build_topic(options: Namespace) -> Topic:
    if "bootstrap" in options:
        return KafkaTopic(options.bootstrap, options.topic)
    return FolderTopic(options.topic_folder, options.topic)


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, then await its streaming query or save or print its result."""
    kwargs = _get_provided_options(options, parameters(options.command))
    if "root" in options:
        kwargs["source"] = RootedSource(options.source, options.root)
    if "topic" in options:
        kwargs["topic"] = _build_topic(options)
    if "checkpoint" in options:
        kwargs["run"] = RunConfig(
            options.checkpoint, **_get_provided_options(options, _RUN_OPTIONS)
        )

    result = COMMANDS[options.command][0](spark, **kwargs)
    if isinstance(result, dumps.DumpLoadResult):
        result = result.failed
    if isinstance(result, StreamingQuery):
        await_all(result)
    else:
        _output_result(result, getattr(options, "save", None))


def _output_result(result: object, output_dir: str | None) -> None:
    if isinstance(result, DataFrame) and output_dir:
        result.write.parquet(output_dir)
    elif isinstance(result, DataFrame):
        _print_rows(result)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            print(f"{name}:", end="\n" if isinstance(value, DataFrame) else " ")
            _output_result(value, output_dir and f"{output_dir}/{name}")
    elif result is not None:
        print(result)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as sorted, untruncated TSV, fetching one partition at a time to the driver."""
    sorted_df = df.orderBy([name for name, dtype in df.dtypes if dtype != "variant"])
    string_cols = [F.col(name).cast("string") for name in df.columns]
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(sorted_df.select(string_cols).toLocalIterator())


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own SparkSession."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with build_session(dict(getattr(options, "conf", []))) as spark:
        execute(spark, options)
