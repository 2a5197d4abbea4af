"""Tests for WARC round trips, the on-disk format and capture assembly from third-party crawls."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries, warc
from tests.llm import samples
from tests.llm.samples import to_multiset

# Synthetic pages, including a payload that looks like a WARC record header.
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
EDGE_CASE_PAGES = [
    (9, "http://a.example/", WARC_LIKE_TEXT),
    (4, "http://a.example/x y\r\nWARC-Type: metadata", WARC_LIKE_TEXT),
    (None, None, WARC_LIKE_TEXT),
    (5, "http://b.example/", "x" * 100),
    (5, "http://b.example/", "x" * 100),
    (6, "", "x" * 99),
    (7, "http://c.example/", "x" * 99),
    (8, "http://c.example/", None),
    (8, "http://c.example/", ""),
    (10, "http://d.example/", "long " * 1_000_000),
]


def make_page_table(rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return pa.table(
        {
            **dict(zip(schema.names, table.columns)),
            **samples.make_conflicting_columns(len(rows)),
        }
    )


def run_reference_sql(pages):
    with duckdb.connect() as conn:
        conn.register("pages", pages)
        return Counter(conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall())


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    table = make_page_table(rows)
    assert to_multiset(
        queries.archived_pages(spark, samples.write_data_dir(tmp_path, pages=table))
    ) == run_reference_sql(table)


def test_archived_pages_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert to_multiset(queries.archived_pages(spark, sample_dir)) == expected


def test_writes_three_records_per_page_and_deduplicates_large_payloads(spark, tmp_path):
    warc.write(
        spark.createDataFrame(make_page_table(EDGE_CASE_PAGES[:5])),
        str(tmp_path),
        archive_bytes=1,
    )
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(contents) == 5 and all(
        content.startswith(b"WARC/1.1\r\n") for content in contents
    )
    assert b"".join(contents).count(WARC_LIKE_TEXT.encode()) == 1
    assert (
        len(
            set(re.findall(rb"Record-ID: <urn:uuid:[-0-9a-f]{36}>", b"".join(contents)))
        )
        == 15
    )

    (tmp_path / "lost-attempt.warc.gz").write_bytes(b"not in the manifest")
    captures = warc.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    ).collect()
    captures_by_page = {row.metadata[0].payload: row for row in captures}
    revisit = captures_by_page[b"page-id: 9\r\n"]
    assert revisit.request.http_headers == "GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"
    assert (revisit.response.type, revisit.response.payload) == ("revisit", b"")
    assert revisit.original.payload == WARC_LIKE_TEXT.encode()
    assert (
        revisit.original.target_uri
        == "http://a.example/x%20y%0D%0AWARC-Type:%20metadata"
    )


def test_joins_records_across_archives_in_either_link_direction(spark, tmp_path):
    content_type_header = "Content-Type: application/http\r\n"
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("metadata", "m1", "q1")
        + make_warc_record("request", "q1")
        + make_warc_record("request", "q2", "r2")
        + make_warc_record("metadata", "m2", "r2", "q2")
        + make_warc_record("metadata", "m3", "r2")
        + make_warc_record("request", "orphan", "missing")
    )
    second_archive_records = [
        make_warc_record(
            "response",
            "r2",
            block=b"HTTP/1.1 200 OK\r\n\r\nbody",
            more=content_type_header,
        ),
        make_warc_record("response", "r1", "q1"),
        make_warc_record("response", "r1", "q1"),
        make_warc_record("conversion", "c1", "r1"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive_records))
    )
    captures_df = warc.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    )
    id_columns = [
        f"{field}.record_id" for field in ("request", "response", "metadata", "others")
    ]
    assert sorted(
        map(tuple, captures_df.select(*id_columns, "response.payload").collect())
    ) == [
        ("<orphan>", None, [], [], None),
        ("<q1>", "<r1>", ["<m1>"], ["<c1>"], b""),
        ("<q2>", "<r2>", ["<m2>", "<m3>"], [], b"body"),
    ]


def test_resolves_record_links_transitively(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("response", "r")
        + make_warc_record("request", "q", "r")
        + make_warc_record("metadata", "m1", "q")
        + make_warc_record("metadata", "m2", "m1", "m3")
        + make_warc_record("metadata", "m3")
        + make_warc_record("conversion", "c", "m3", "c")
        + make_warc_record("metadata", "loop1", "loop2")
        + make_warc_record("metadata", "loop2", "loop1")
    )
    captures_df = warc.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    )
    id_columns = [
        f"{field}.record_id" for field in ("request", "response", "metadata", "others")
    ]
    assert sorted(
        map(tuple, captures_df.select("capture_id", *id_columns).collect())
    ) == [
        ("<loop1>", None, None, ["<loop1>"], []),
        ("<loop2>", None, None, ["<loop2>"], []),
        ("<r>", "<q>", "<r>", ["<m1>", "<m2>", "<m3>"], ["<c>"]),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("resource", "r", block=b"x" * 50)[:-20]
    )
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_records(warc.list_archives(spark, str(tmp_path))).collect()
