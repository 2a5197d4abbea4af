"""Test named queries on small synthetic datasets against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.plans.catalog import discover_queries
from tests.comparison import assert_rows
from tests.odd_tables import at_minute, write_data_dir

TODAY = date(2024, 1, 31)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def message(offset, minute=0, value=b"{}", key=None):
    return key, value, "t", 0, offset, at_minute(minute), at_minute(minute)


def staged(offset, minute=0, partition=0):
    return "{}", "kafka:t", offset, partition, at_minute(minute)


def make_commit_rows(*commits, group="g", partition=0):
    return [
        (group, "t", partition, offset, at_minute(minute)) for minute, offset in commits
    ]


def make_session_row(project, start_minute, end_minute, load_minute=0, views=1):
    return (
        project,
        at_minute(start_minute),
        at_minute(end_minute),
        1,
        views,
        1,
        at_minute(load_minute),
    )


def edges(*links):
    return [
        (index, TODAY, prev, curr, "link", n)
        for index, (prev, curr, n) in enumerate(links)
    ]


def test_group_lag(run):
    offsets = make_commit_rows((-1, 0), (5, 2), (10, 3), (10, 3), (20, 4), (20, 8))
    result_df = run(
        "topic_group_lag",
        topic_messages=[message(0, 0), message(4, 5), message(9, 10)],
        group_offsets=offsets + make_commit_rows((0, 7), partition=1),
    )
    assert_rows(
        result_df,
        [
            ("g", "t", 0, 5, 8, 10, 2, 7, at_minute(10)),
            ("g", "t", 1, 1, 7, None, None, 0, at_minute(0)),
        ],
    )


def test_group_rewinds(run):
    result_df = run(
        "group_rewinds",
        topic_messages=[message(offset) for offset in (1, 2, 3, 5, 8)],
        group_offsets=make_commit_rows((10, 8)),
        bridge_commits=make_commit_rows((10, 8), (20, 2), (20, 2), (30, 4), (40, 0)),
        pageviews_raw=[
            *(staged(2, minute) for minute in (5, 20, 20, 45)),
            *(staged(3, minute) for minute in (25, 26)),
            *(staged(4, minute) for minute in (5, 25)),
            staged(5, 5),
            staged(5, 25, partition=None),
        ],
    )
    assert_rows(
        result_df,
        [
            ("g", "t", 0, at_minute(20), 8, 2, 3, 2, 3),
            ("g", "t", 0, at_minute(40), 4, 0, 3, 0, 1),
        ],
    )


def test_offset_gaps(run):
    result_df = run(
        "raw_offset_gaps",
        topic_messages=[*map(message, (1, 2, 5, 6, 7, 9)), message(3, value=b"[]")],
        pageviews_raw=[
            staged(1),
            staged(3),
            staged(6),
            staged(6),
            staged(9, partition=None),
        ],
    )
    assert_rows(result_df, [("t", 0, 2, 5, 2, "lost"), ("t", 0, 7, 9, 2, "pending")])


def test_session_concurrency(run):
    rows = [("a", 10, 30), ("a", 20, 70), ("b", 25, 60), ("c", 70, 80), ("d", 40, 40)]
    rows.append(("b", 185, 240))
    result_df = run(
        "session_concurrency", session_metrics=[make_session_row(*row) for row in rows]
    )
    hours = [(0, 2, 2, 25), (60, 2, 1, 60), (120, 0, 0, 120), (180, 1, 1, 185)]
    assert_rows(
        result_df,
        [
            (at_minute(hour), active, peak, at_minute(peak_at))
            for hour, active, peak, peak_at in hours
        ],
    )


def test_three_step_funnels(run):
    links = [("A", "B", 4), ("A", "B", 3), ("B", "A", 9), ("B", "C", 5), ("C", "D", 8)]
    result_df = run(
        "top_three_step_funnels", nav_edges=edges(*links, ("other-search", "A", 99))
    )
    assert_rows(result_df, [(1, "A", "B", "C", 7, 5, 5), (2, "B", "C", "D", 5, 8, 5)])


def test_similar_pages(run):
    referrers = {
        "P": "abcdef",
        "Q": "abcdef",
        "R": "cdefgh",
        "S": "efghij",
        "T": "abcd",
    }
    links = [
        (referrer, page, 1) for page, names in referrers.items() for referrer in names
    ]
    assert_rows(
        run("similar_pages", nav_edges=edges(*links)),
        [
            ("P", "Q", 6, 1.0),
            ("P", "R", 4, 0.5),
            ("Q", "R", 4, 0.5),
            ("R", "S", 4, 0.5),
        ],
    )


def test_funnel_unknown_steps(run):
    result_df = run(
        "funnel_unknown_steps",
        nav_edges=edges(("New_York", "Pay", 9), ("new_york", "Pay", 1)),
        funnel_defs=[
            (4, ["new york ", "Pay", "new york "]),
            (7, ["Gone", None, "new york "]),
        ],
    )
    assert_rows(result_df, [("new york ", 2, 4, "New_York"), ("Gone", 1, 7, None)])


def test_feed_coverage(run):
    lines_by_hour = {
        0: ["en A 1 1"] * 8,
        1: ["en A 1 1"],
        3: ["<html>"],
        4: ["en A 1 1"] * 8,
    }
    lines = [
        (f"feed/pageviews-20240131-0{hour}0000.gz", line_number, line)
        for hour, file_lines in lines_by_hour.items()
        for line_number, line in enumerate(file_lines)
    ]
    hours = [
        (1, 8, 0, "ok"),
        (1, 1, 0, "thin"),
        (0, 0, 0, "missing"),
        (1, 0, 1, "unusable"),
    ]
    expected = [
        ("feed", at_minute(60 * hour), *row)
        for hour, row in enumerate([*hours, hours[0]])
    ]
    assert_rows(run("log_feed_coverage", pageview_lines=lines), expected)


def test_key_audit(run):
    page = b'{"page":"A"}'
    title = b'{"page":"","title":"B"}'
    messages = [
        (page, b"A"),
        (title, b"B"),
        (b"{}", b""),
        (b"[]", b"A"),
        (page, None),
        (title, b"A"),
    ]
    result_df = run(
        "topic_key_audit",
        topic_messages=[
            message(offset, 0, *msg) for offset, msg in enumerate(messages)
        ],
    )
    assert_rows(result_df, [("t", 0, TODAY, 5, 3, 1, 1, 4)])


def test_topic_outages(run):
    window_counts = [1, 10, 10, 1, 0, 10, 10]
    minutes = [
        15 * window_index
        for window_index, count in enumerate(window_counts)
        for _ in range(count)
    ]
    result_df = run(
        "topic_outages", topic_messages=[message(*pair) for pair in enumerate(minutes)]
    )
    assert_rows(result_df, [("t", at_minute(45), at_minute(75), 1, 20.0)])


def test_log_reconciliation(run):
    payload = '{"project":"en","page":"A","views":1,"bytes":1}'
    lines = [
        (name, line_number, "en A 1 1")
        for name in ("done", "new", "revised")
        for line_number in (1, 2)
    ]
    staged_rows = [
        (payload, "done", 1),
        (payload, "done", 2),
        (payload, "revised", 1),
        (payload, "revised", 1),
    ]
    staged_rows += [("{}", "revised", 2), (payload, "revised", 3)]
    result_df = run(
        "raw_log_reconciliation",
        pageview_lines=lines,
        pageviews_raw=[(*row, None, at_minute(0)) for row in staged_rows],
    )
    expected = [("done", 2, 2, 0, 0, 0, "none"), ("new", 2, 0, 0, 2, 0, "stage")]
    assert_rows(result_df, [*expected, ("revised", 2, 1, 1, 0, 2, "restage")])


def test_write_delays(run):
    rows = [
        make_session_row("a", 0, 10, 30),
        make_session_row("a", 0, 10, 90),
        make_session_row("b", 0, 10, 50),
    ]
    result_df = run("session_write_delays", session_metrics=rows)
    assert_rows(result_df, [(TODAY, 2, 1, 1, 30 * 60_000.0, 40 * 60_000)])


def test_quantiles_preserve_int64_precision(run):
    views = 2**53 + 1
    result_df = run(
        "approx_session_quantiles",
        session_metrics=[make_session_row("a", 0, 1, views=views)],
    )
    assert_rows(
        result_df.filter("measure = 'total_views'"),
        [("a", "total_views", 1, views, views, views)],
    )
