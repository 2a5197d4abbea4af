"""Generators for small test tables covering edge cases that are rare in real data.

All data is synthetic, and much of the text is deliberately malformed. Timestamps use coarse
intervals and names have low cardinality, so ties and exact boundary values are common.
"""

from __future__ import annotations

import gzip
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.operators.navigation import ENTRY_MARKERS, EXIT_MARKER
from footfall.sources.datasets import SCHEMAS, table_path

MIDNIGHT = datetime(2024, 1, 31, tzinfo=UTC)

TITLES = [
    *["Home", "home", "Cart", "Pay", "Done", "NaN", "null", "-", "1987", "other-thing"],
    *['"Hi"_there', "back\\slash", "two words", "two_words", "caf\u00e9", "cafe\u0301"],
    *["\U0001f600", "\uff5e", ',"value":'],
]
PROJECTS = ["en", "en", "en", "EN", "de.m", "", "unknown", "\U0001f600"]
COUNTS = [
    0,
    1,
    2,
    7,
    -3,
    2**40,
    2**63,
    2.5,
    -2.5,
    4.0,
    "7",
    "+1.5",
    "1e3",
    " 7",
    "n/a",
    True,
    None,
]
MALFORMED_JSON = [
    *[
        '{"project":"en"',
        '{"project":"en"}{}',
        '{"project":"en"} x 1 2',
        '{"project":"en",}',
    ],
    *[
        '{"project":"en","project":"de"}',
        '{"project":"en","views":NaN}',
        "{'project':'en'}",
    ],
    *[
        "1,2",
        "1] x",
        "null",
        "42",
        "-0.5e3",
        "true",
        "[1, 2]",
        '"hello"',
        "{}",
        "007",
        '"a" "b"',
    ],
]
EDGE_CASE_LOG_LINES = [
    *["", " \t\u3000", "en Short 5", "en Bad x 7", "en Bad 1_000 7", "en Bad \u0663 7"],
    *[
        "en Big 9223372036854775808 1",
        '"" Orphan 1 0',
        '""" Orphan 2 0',
        'e"n" Home 1 1',
    ],
    *['"de" New   York City 3 30', "12 Num -3 +020", "\x1cen\x1fHome\x851 2\x0b"],
    *["en zero\u200bwidth 1 2", "x" * 150 + " \U0001f600" * 2, ' {"title":"Alt"}\t'],
]
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at_minute(minutes: float) -> datetime:
    """Return ``MIDNIGHT`` offset by the given number of minutes."""
    return MIDNIGHT + timedelta(minutes=minutes)


def write_table(path: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to a data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_gzip(path: Path, lines: list[str]) -> str:
    """Write lines to a gzip file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    return {
        "pageview_lines": _generate_log_lines(rng),
        "edge_lines": _generate_dump_lines(rng)
        + _generate_dated_dump_lines(random.Random(seed)),
        "topic_messages": messages,
        "group_offsets": _generate_commits(rng, messages),
        "pageviews_raw": _generate_raw_rows(rng, messages),
        "session_metrics": _generate_sessions(rng),
        "nav_edges": _generate_edges(rng),
        "funnel_defs": _generate_funnels(rng),
        "bridge_commits": _generate_commits(rng, messages[:500]),
    }


def _generate_pageview(rng: random.Random) -> str:
    fields = {
        "project": rng.choice([*PROJECTS, None, 12, False]),
        "page": rng.choice([*TITLES, "", None, None, 1987]),
        "title": rng.choice(["Alt", "", None]),
        "views": rng.choice(COUNTS),
        "bytes": rng.choice(COUNTS),
        rng.choice(["Views", "a.b", ""]): rng.choice(
            [{"project": "inner"}, [None], 1.5]
        ),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.85
    }
    return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)


def _number_and_shuffle_lines(
    files: dict[str, list[str]], rng: random.Random
) -> list[tuple]:
    rows = [
        (name, 3 * i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        plain_line = (
            f"{rng.choice(PROJECTS)} {rng.choice(TITLES)} {rng.randint(-1, 4)} 10"
        )
        edge_case_line = rng.choice(MALFORMED_JSON + EDGE_CASE_LOG_LINES)
        return rng.choice(
            [plain_line, plain_line, _generate_pageview(rng), edge_case_line]
        )

    file_names = [
        *["a/pageviews-20240129-230000.gz", "b/pageviews-20240129-230000.gz"],
        *["a/pageviews-20240130-000000.gz", "a/pageviews-20240130-130000.gz"],
        *["a/pageviews-20240202-010000.gz", "a/pageviews-20240230-010000.gz"],
        *["a/pageviews-20240130-240000.gz", "odd name+100%=x.txt", "007"],
    ]
    files = {
        name: [generate_line() for _ in range(rng.choice([20, 160]))]
        for name in file_names
    }
    files["all-odd.gz"] = MALFORMED_JSON + EDGE_CASE_LOG_LINES
    files["blank.gz"] = ["", " "]
    files["error-page.gz"] = ["<html>", "</html>"]
    files["marked.gz"] = ["\ufeffen Home 1 1"]
    return _number_and_shuffle_lines(files, rng)


def _generate_page_name(rng: random.Random) -> str | None:
    return rng.choice(
        [*TITLES, "Home", "Home", *ENTRY_MARKERS, EXIT_MARKER, EXIT_MARKER, None]
    )


def _generate_dump_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(num_lines: int) -> list[str]:
        counts = ["0", "5", "+5", "007", "-2", str(2**40)]
        return [
            "\t".join(
                [
                    _generate_page_name(rng) or "",
                    _generate_page_name(rng) or "",
                    edge_type,
                    rng.choice(counts),
                ]
            )
            for edge_type in rng.choices(["link", " other ", ""], k=num_lines)
        ]

    files = {
        "sound.tsv.gz": [*generate_lines(150), "", *generate_lines(150)],
        "site/one.tsv.gz": ["a\t\tlink\t1"],
        "header.tsv.gz": ["prev\tcurr\ttype\tn", *generate_lines(5)],
        "spaces.tsv.gz": [*generate_lines(5), "  "],
        "counts.tsv.gz": [
            *generate_lines(5),
            "a\tb\tlink\t 1",
            "a\tb\tlink\t",
            f"a\tb\tlink\t{2**63}",
        ],
        "fields.tsv.gz": ["a\tb\t1", *generate_lines(5), "a\tb\tlink\t1\t"],
        "blank.tsv.gz": [""],
    }
    return _number_and_shuffle_lines(files, rng)


def _generate_dated_dump_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(num_lines: int) -> list[str]:
        page_pairs = (
            f"{_generate_page_name(rng) or ''}\t{_generate_page_name(rng) or ''}"
            for _ in range(num_lines)
        )
        return [f"{pair}\tlink\t{rng.choice([0, 5, 5, -2])}" for pair in page_pairs]

    files = {
        "en-2022-12.tsv.gz": generate_lines(200),
        "en-2023-01.tsv.gz": [*generate_lines(9), "cut off"],
        "en-2023-02.tsv.gz": ["", "a\t\tlink\t1", *generate_lines(200)],
        "en-2023-13.tsv.gz": generate_lines(5),
        "feed/de-1-2023-02.tsv.gz": ["\t\t\t1"],
        "feed/de-1-2023-09.tsv.gz": ["a\t\t\t1"],
        "-2023-02.tsv.gz": generate_lines(3),
    }
    return _number_and_shuffle_lines(files, rng)


def _generate_messages(rng: random.Random) -> list[tuple]:
    def generate_payload() -> bytes | None:
        text = _generate_pageview(rng)
        malformed_texts = [
            json.dumps(text),
            json.dumps(json.dumps(text)),
            rng.choice(MALFORMED_JSON),
            "",
        ]
        texts = [*[text] * 12, f"\r\n {text}\n", *malformed_texts]
        return rng.choice(
            [*(text.encode() for text in texts), b'{"project":"\xff"}', None]
        )

    offsets = {("views", 0): 0, ("views", 1): 250, ("views", 7): 2**32, ("a:b", 0): 3}
    rows: list[tuple] = []
    minute = -200
    for _ in range(900):
        minute += rng.choice([0, 0, 0, 0, 0, 5, 5, 10]) + 55 * (rng.random() < 0.02)
        topic, partition = rng.choice(list(offsets))
        offsets[topic, partition] += rng.choice([1, 1, 1, 4])
        key = rng.choice(
            [*(title.encode() for title in TITLES[-4:]), b"", b"\xff", None]
        )
        message = (
            key,
            generate_payload(),
            at_minute(minute - rng.choice([*[0] * 9, 5, 15, 25, 60, 1500, -5])),
        )
        if rows and rng.random() < 0.15:
            duplicate_row = rng.choice(rows[-30:])
            message = (duplicate_row[0], duplicate_row[1], duplicate_row[5])
        position = (topic, partition, offsets[topic, partition])
        rows.append((*message[:2], *position, message[2], at_minute(minute)))
    return rows


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("stray", "views", 9, 5, at_minute(0)),
        ("stray", "gone", 0, 5, at_minute(0)),
    ]
    for _, _, topic, partition, offset, _, arrived_at in rng.sample(messages, 60):
        committed_at = arrived_at + timedelta(minutes=rng.choice([0, 0, 30, -5000]))
        for _ in range(rng.choice([1, 1, 3])):
            consumer_group = rng.choice(
                ["bridge", "bridge", "export", f"adhoc{offset % 5}"]
            )
            rows.append(
                (
                    consumer_group,
                    topic,
                    partition,
                    offset + rng.choice([1, 1, -300, 900]),
                    committed_at,
                )
            )
    return rows


def _generate_raw_rows(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    def generate_payload() -> str:
        return rng.choice(
            [
                _generate_pageview(rng),
                _generate_pageview(rng),
                '{"views":1e2}',
                "[1]",
                '"text"',
            ]
        )

    rows = []
    for _, _, topic, partition, offset, _, arrived_at in rng.choices(
        messages[:500], k=500
    ):
        loaded_at = arrived_at + timedelta(minutes=rng.choice([-5, 0, 10, 30, 35]))
        nullable_partition = rng.choice([partition, partition, partition, None])
        rows.append(
            (
                generate_payload(),
                f"kafka:{topic}",
                offset,
                nullable_partition,
                loaded_at,
            )
        )
    for _ in range(150):
        file_name = rng.choice(
            ["a/pageviews-20240129-230000.gz", "old.gz", "error-page.gz"]
        )
        rows.append(
            (
                generate_payload(),
                file_name,
                rng.randint(1, 30),
                None,
                at_minute(rng.choice([-3000, -0.5, 0])),
            )
        )
    return rows + rng.sample(rows, 30)


def _generate_sessions(rng: random.Random) -> list[tuple]:
    rows = [
        ("lone", at_minute(-30_000), at_minute(-29_000), 1, None, None, at_minute(0))
    ]
    for _ in range(900):
        start = 5 * rng.randint(*rng.choice([(-300, 12), (-290, 0), (-3000, 0)]))
        end = start + rng.choice([10, 10, 10, 15, 60, 2, 0, -20])
        event_count = rng.choice([1, 1, 2, 3, 0]) + 500 * (rng.random() < 0.01)
        totals = rng.choices([None, 0, 5, -1], k=2)
        rows.append(
            (
                rng.choice(PROJECTS),
                at_minute(start),
                at_minute(end),
                event_count,
                *totals,
                at_minute(end + 15),
            )
        )
    return rows + [
        (*row[:-1], at_minute(rng.randint(0, 1))) for row in rng.choices(rows, k=80)
    ]


def _generate_edges(rng: random.Random) -> list[tuple]:
    months = [date(2023, 8, 1), date(2023, 9, 1), date(2023, 12, 1)]
    path_nodes = ["Done", *(f"trail{step:02}" for step in range(20))]
    pairs = [(_generate_page_name(rng), _generate_page_name(rng)) for _ in range(700)]
    pairs += [("Home", f"leaf{leaf}") for leaf in range(200)]
    weighted_edges = [
        (*pair, rng.choice([0, 10, 10, 10, 20, -10, 2**33])) for pair in pairs
    ]
    weighted_edges += [
        (*pair, 30) for pair in zip(path_nodes, path_nodes[1:], strict=False)
    ]
    weighted_edges += [
        (f"fan{src}", f"twin{dst}", 10)
        for src in range(6)
        for dst in range(src // 5, 4)
    ]
    weighted_edges += [
        ("isle1", "isle2", 10),
        ("isle3", "isle2", 10),
        ("loner", "loner", 10),
    ]
    edge_types = ["link", "link", "other", "external", None]
    return [
        (3 * index, rng.choice(months), prev, curr, rng.choice(edge_types), n)
        for index, (prev, curr, n) in enumerate(
            rng.sample(weighted_edges, len(weighted_edges))
        )
    ]


def _generate_funnels(rng: random.Random) -> list[tuple]:
    funnels = [
        [_generate_page_name(rng) for _ in range(rng.choice([1, 2, 2, 3, 9]))]
        for _ in range(80)
    ]
    return list(enumerate([None, [], ["Home", "Cart"] * 3, *funnels, *funnels[:5]]))
