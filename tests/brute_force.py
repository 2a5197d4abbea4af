"""Brute-force Python reference implementations for logic that SQL cannot express or parses its own way."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

from footfall.operators.navigation import ENTRY_MARKERS, EXIT_MARKER
from footfall.plans.sql_terms import MESSAGES
from tests.comparison import fetch_sql_rows

NOT_JSON = object()
SESSION_GAP = timedelta(minutes=10)
WATERMARK_DELAY = timedelta(minutes=15)

Event = tuple[str, datetime, int, int]


def parse_strict_json(text: str) -> object:
    """Parse JSON text, returning ``NOT_JSON`` if it is invalid or has duplicate keys."""

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return NOT_JSON


def parse_line(line: str) -> tuple:
    """Parse a log line into ``(outcome, project, page, views, bytes)``."""

    def to_bigint(value: object) -> int | None:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    def to_string(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    def make_empty_result(outcome: str) -> tuple:
        return outcome, None, None, None, None

    match parse_strict_json(line.strip()), line.split():
        case _, []:
            return make_empty_result("blank")
        case dict(fields), _:
            names = map(to_string, (fields.get("project"), fields.get("page")))
            return (
                "json",
                *names,
                to_bigint(fields.get("views")),
                to_bigint(fields.get("bytes")),
            )
        case value, _ if value is not NOT_JSON:
            return make_empty_result("not_an_object")
        case _, [raw_project, word, *words, views, size]:
            counts = [
                re.fullmatch("[+-]?[0-9]+", n) and to_bigint(int(n))
                for n in (views, size)
            ]
            if None in counts:
                return make_empty_result("bad_integer")
            project = re.sub(r'\A"+(.*?)"*\Z', r"\1", raw_project) or None
            return "positional", project, " ".join([word, *words]), *counts
    return make_empty_result("too_few_fields")


def sessionize(events: Iterable[Event]) -> list[list[Event]]:
    """Group each project's events into sessions, splitting on gaps longer than ``SESSION_GAP``."""
    sessions: list[list[Event]] = []
    for event in sorted(events):
        if (
            sessions
            and sessions[-1][-1][0] == event[0]
            and event[1] - sessions[-1][-1][1] <= SESSION_GAP
        ):
            sessions[-1].append(event)
        else:
            sessions.append([event])
    return sessions


def simulate_session_stream(batches: Iterable[list[Event]]) -> list[tuple]:
    """Return the rows the session stream should write for the given micro-batches."""
    output_rows, pending_events, watermark = [], [], None
    for batch in filter(None, batches):
        pending_events += [
            event
            for event in batch
            if watermark is None or event[1] + SESSION_GAP > watermark
        ]
        batch_watermark = max(event[1] for event in batch) - WATERMARK_DELAY
        watermark = max(watermark or batch_watermark, batch_watermark)
        sessions = sessionize(pending_events)
        pending_events = []
        for session in sessions:
            projects, timestamps, views, sizes = zip(*session, strict=True)
            if timestamps[-1] + SESSION_GAP <= watermark:
                totals = len(session), sum(views), sum(sizes)
                output_rows.append(
                    (projects[0], timestamps[0], timestamps[-1] + SESSION_GAP, *totals)
                )
            else:
                pending_events += session
    return output_rows


def events_by_arrival_day(data_dir: str) -> list[list[Event]]:
    """Return a data directory's events grouped by arrival date, in date order."""
    events_by_day = defaultdict(list)
    columns = "arrived_at::DATE, project, event_ts, views, bytes"
    for day, *event in fetch_sql_rows(
        f"WITH {MESSAGES} SELECT {columns} FROM typed_events", data_dir
    ):
        events_by_day[day].append(tuple(event))
    return [events_by_day[day] for day in sorted(events_by_day)]


class SiteGraph:
    """In-memory graph of the pages, links, entries and exits in a data directory's navigation edges."""

    def __init__(self, data_dir: str) -> None:
        edges = fetch_sql_rows(
            "SELECT prev, curr, n, edge_id FROM nav_edges ORDER BY edge_id", data_dir
        )
        nodes = {node for edge in edges for node in edge[:2]}
        self.pages = nodes - {None, EXIT_MARKER, *ENTRY_MARKERS}
        self.entries = Counter()
        self.exits = Counter()
        self.first_edge = {}
        link_weights = Counter()
        for prev, curr, n, edge_id in edges:
            self.first_edge.setdefault((prev, curr), edge_id)
            if prev in ENTRY_MARKERS and curr in self.pages:
                self.entries[curr] += n
            elif curr == EXIT_MARKER:
                self.exits[prev] += n
            elif prev != curr and {prev, curr} <= self.pages:
                link_weights[prev, curr] += n
        self.links = dict(+link_weights)

    def top_entries(self, k: int) -> list[str]:
        """Return the top ``k`` pages by entry count, breaking ties by name."""
        return sorted(self.entries, key=lambda page: (-self.entries[page], page))[:k]


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties counted as half."""
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
