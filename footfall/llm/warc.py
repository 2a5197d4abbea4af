"""Web archives (WARC 1.1): write pages, read records, and assemble them into captures.

A crawler stores one capture as several records linked by ``WARC-Concurrent-To``. References may
point in either direction and span files, so captures are assembled by joining on record ids, never
by position. Python only handles record framing; Spark serializes and parses the records.
"""

from __future__ import annotations

import io
import itertools
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import storage, tasks
from footfall.operators.joins import lookup, union_by_name
from footfall.sources import files

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_FRAME_COLUMN_TYPES = {
    "archive": "string",
    "head": "binary",
    "http_head": "binary",
    "payload": "binary",
}
_BATCH_BYTES = 4 << 20
_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")


def write(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a capture in a new shared folder.

    A capture is a request, a response and a metadata record with the page's id, each a gzip member.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id keeps the payload
    and the others become revisit records. Returns the manifest, with each archive's ``path``.

    Null html is treated as empty. A null URL is stored as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Null ids sort last, and among tied rows exactly one
    becomes the response. Other columns are ignored; empty input produces no archives.
    """
    folder = storage.prepare_output_folder(pages.sparkSession, folder)
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        tasks.text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _serialize_records(
        _mark_revisits(df, min_revisit_bytes), folder, warc_date
    )
    manifest_schema = "path string, n_records bigint, n_bytes bigint"
    manifest = tasks.map_batches(
        records, _write_archives, manifest_schema, folder, archive_bytes
    )
    return storage.publish(manifest, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the manifest, or scan for WARC files if there is none."""
    if files.exists(spark, f"{folder}/manifest"):
        return storage.read_manifest(spark, folder).select("path")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.option("pathGlobFilter", "*.warc{,.gz}").load(folder).select("path")


def read_records(listing: DataFrame) -> DataFrame:
    """Read the uncompressed or gzip archive at each ``path``, returning one row per record.

    ``headers`` and ``http_headers`` are unparsed text. ``payload`` is the content after them,
    returned with its size and SHA-256. A truncated record or a missing length raises an error.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _FRAME_COLUMN_TYPES.items())
    frames = tasks.map_batches(
        storage.repartition_file_listing(listing.select("path")), _read_archives, schema
    )
    header_text = F.make_valid_utf8(F.col("head").cast("string"))
    records = frames.withColumn(
        "headers", F.regexp_replace(header_text, r"\r?\n[ \t]+", " ")
    )
    concurrent_ids = F.regexp_extract_all(
        "headers", _build_field_pattern("WARC-Concurrent-To")
    )
    return records.select(
        "archive",
        extract_header_field("headers", "WARC-Record-ID").alias("record_id"),
        F.lower(extract_header_field("headers", "WARC-Type")).alias("type"),
        concurrent_ids.alias("concurrent_to"),
        extract_header_field("headers", "WARC-Refers-To").alias("refers_to"),
        extract_header_field("headers", "WARC-Target-URI").alias("target_uri"),
        "headers",
        F.make_valid_utf8(F.col("http_head").cast("string")).alias("http_headers"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
        "payload",
    )


def extract_header_field(headers: Column | str, name: str) -> Column:
    """Extract the first value of the header field ``name``, or null if it is missing."""
    return F.nullif(
        F.call_function("regexp_extract", headers, _build_field_pattern(name)),
        F.lit(""),
    )


def _build_field_pattern(name: str) -> Column:
    return F.lit(rf"(?i)(?:\A|\n){name}:[ \t]*([^\r\n]*[^\r\n \t])")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested row per capture.

    Requires ``record_id``, ``type``, ``concurrent_to`` and ``refers_to``; drop unneeded columns
    first, especially the payload. ``response`` is a response, revisit or resource record as a
    struct, and ``original`` is the record that a revisit refers to, if present. ``request`` and
    the ``metadata`` array hold records linked to the response in either direction, directly or
    transitively; the rest go in ``others``. An orphan record gets its own row with a null
    response. Records are deduplicated by id, or by content if they have none.
    """
    keyed = records.select(
        F.coalesce("record_id", F.hex(F.xxhash64("*"))).alias("id"),
        F.coalesce(F.col("type").isin(*_RESPONSE_RECORD_TYPES), F.lit(False)).alias(
            "answers"
        ),
        F.struct("*").alias("record"),
    )
    keyed = tasks.checkpoint(keyed.dropDuplicates(["id"]))
    response_records = keyed.filter("answers")
    related_records = keyed.filter("NOT answers")

    references = keyed.select("id", F.explode("record.concurrent_to").alias("other"))
    links = references.union(references.select("other", "id"))
    direct = links.join(
        response_records.select(F.col("id").alias("other")), "other", "left_semi"
    )
    direct = tasks.checkpoint(
        direct.select("id", F.col("other").alias("capture_id")).distinct()
    )
    unassigned = links.join(direct, "id", "left_anti").join(
        related_records, "id", "left_semi"
    )

    assigned = related_records.join(_follow_links(direct, unassigned), "id", "left")
    grouped = assigned.groupBy(F.coalesce("capture_id", "id").alias("capture_id")).agg(
        F.sort_array(F.collect_list("record")).alias("all")
    )
    responses = response_records.select(
        F.col("id").alias("capture_id"), F.col("record").alias("response")
    )
    is_revisit = F.col("response.refers_to").isNotNull()
    originals = response_records.select(
        F.col("id").alias("original_id"), F.col("record").alias("original")
    )
    revisits = responses.filter(is_revisit).join(
        originals, F.col("response.refers_to") == F.col("original_id"), "left"
    )
    captures = union_by_name(revisits, responses.filter(~is_revisit)).join(
        grouped, "capture_id", "full"
    )

    members = F.coalesce("all", F.array())
    request = F.get(F.filter(members, lambda record: record["type"] == "request"), 0)
    metadata = F.filter(members, lambda record: record["type"] == "metadata")
    others = F.filter(
        members,
        lambda record: ~record["type"].eqNullSafe("metadata")
        & ~record.eqNullSafe(F.col("request")),
    )
    return captures.withColumn("request", request).select(
        "capture_id",
        "request",
        "response",
        "original",
        metadata.alias("metadata"),
        others.alias("others"),
    )


def _follow_links(direct: DataFrame, unassigned: DataFrame) -> DataFrame:
    """Extend the ``direct`` capture assignments along the links of ``unassigned`` records.

    The search is breadth-first, so each record is assigned to its nearest captures.
    """
    levels = [direct]
    while True:
        unassigned, (n_unassigned,) = tasks.checkpoint_with_metrics(
            unassigned, F.count("*")
        )
        if not n_unassigned:
            break
        # A record shared by several captures propagates only the smallest capture id.
        frontier = (
            levels[-1]
            .groupBy("id")
            .agg(F.min("capture_id"))
            .toDF("other", "capture_id")
        )
        reached = (
            lookup(unassigned, frontier, ["other"], "inner")
            .select("id", "capture_id")
            .distinct()
        )
        reached = tasks.checkpoint(reached)
        if reached.isEmpty():
            break
        levels.append(reached)
        unassigned = unassigned.join(reached, "id", "left_anti")
    return union_by_name(*levels)


def _mark_revisits(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``is_revisit``, and ``first``, the smallest sort key among rows with the same payload."""
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    candidates = df.filter(F.length("payload") >= min_revisit_bytes)
    duplicates = (
        candidates.groupBy("digest", sort_key.alias("first"))
        .count()
        .groupBy("digest")
        .agg(
            F.min(F.struct("first", "count")).alias("least"),
            F.sum("count").alias("copies"),
        )
        .filter("copies > 1")
        .select("digest", "least.first", (F.col("least.count") > 1).alias("is_tied"))
    )
    duplicates, (n_ties,) = tasks.checkpoint_with_metrics(
        duplicates, F.count_if("is_tied")
    )
    marked = df.join(duplicates, "digest", "left").withColumn(
        "is_revisit", F.coalesce(sort_key != F.col("first"), F.lit(False))
    )
    if not n_ties:
        return marked
    is_tied = F.coalesce(F.col("is_tied") & ~F.col("is_revisit"), F.lit(False))
    # Break ties between identical rows with a generated id, checkpointed so that it stays stable.
    tied = tasks.checkpoint(
        marked.filter(is_tied).withColumn("at", F.monotonically_increasing_id())
    )
    min_row_ids = tied.groupBy("digest").agg(F.min("at").alias("winner"))
    tied = lookup(tied, min_row_ids, ["digest"]).withColumn(
        "is_revisit", F.expr("at != winner")
    )
    return union_by_name(marked.filter(~is_tied), tied)


def _format_uuid_urn(hex_digest: Column) -> Column:
    """Format a hash of at least 32 hex digits as a name-based UUID URN in angle brackets."""
    return F.regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _escape_uri(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        percent_encoded = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.rlike(r"[\x00-\x20\x7F]"), percent_encoded).otherwise(char)

    encoded = F.array_join(F.transform(F.split(url, ""), escape_char), "")
    return F.when(url.rlike(r"[\x00-\x20\x7F]"), encoded).otherwise(url)


def _serialize_headers(
    start_line: Column, fields: Mapping[str, Column | str]
) -> Column:
    """Serialize the start line, one line per non-null field, and a blank line to bytes."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", start_line, *lines, F.lit("\r\n")).cast("binary")


def _serialize_records(df: DataFrame, folder: str, warc_date: str) -> DataFrame:
    """Serialize the request, response and metadata records of each capture."""
    is_revisit = F.col("is_revisit")
    # Derive the original's id from the digest so that revisits can reference it without a join.
    original_id = _format_uuid_urn(
        F.sha2(F.concat(F.lit(folder + warc_date), "digest"), 256)
    )
    is_original = F.col("first").isNotNull() & ~is_revisit

    def generate_record_id() -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))

    df = df.withColumns(
        {
            "uri": _escape_uri(F.col("url")),
            "request_id": generate_record_id(),
            "response_id": F.when(is_original, original_id).otherwise(
                generate_record_id()
            ),
            "metadata_id": generate_record_id(),
        }
    )
    host, target = (
        F.regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    http_headers = _serialize_headers(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    page_id_line = F.concat(F.lit("page-id: "), "page_id", F.lit("\r\n"))
    df = df.withColumns(
        {
            "request": _serialize_headers(
                F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
            ),
            "response": F.when(is_revisit, http_headers).otherwise(
                F.concat(http_headers, "payload")
            ),
            "metadata": F.coalesce(page_id_line, F.lit("")).cast("binary"),
        }
    )

    def build_record(
        block_col: str, record_type: Column | str, fields: Mapping[str, Column | str]
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": F.col(f"{block_col}_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("uri"),
        }
        headers = _serialize_headers(
            F.lit("WARC/1.1"),
            {**common_fields, **fields, "Content-Length": F.length(block_col)},
        )
        return F.concat(headers, block_col, F.lit(b"\r\n\r\n")).alias(block_col)

    concurrent_to = {"WARC-Concurrent-To": F.col("response_id")}
    response_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, original_id),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_uri(F.col("first.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": "application/http; msgtype=response",
    }
    request_fields = {
        **concurrent_to,
        "Content-Type": "application/http; msgtype=request",
    }
    metadata_fields = {**concurrent_to, "Content-Type": "application/warc-fields"}
    return df.select(
        build_record("request", "request", request_fields),
        build_record(
            "response",
            F.when(is_revisit, "revisit").otherwise("response"),
            response_fields,
        ),
        build_record("metadata", "metadata", metadata_fields),
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    captures = itertools.chain.from_iterable(zip(*batch.columns) for batch in batches)
    for first_capture in captures:
        path = f"{folder}/{storage.make_attempt_filename(TaskContext.get().partitionId(), '.warc.gz')}"
        n_records = n_bytes = 0
        with storage.create(path) as file:
            for capture in itertools.chain([first_capture], captures):
                for record in capture:
                    n_bytes += file.write(
                        zlib.compress(record.as_buffer(), level=1, wbits=31)
                    )
                n_records += len(capture)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in itertools.chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        with storage.open_file(path) as file:
            is_gzip = file.read(2) == b"\x1f\x8b"
            file.seek(0)
            stream = pa.CompressedInputStream(file, "gzip") if is_gzip else file
            frames = _iter_warc_records(io.BufferedReader(stream, 1 << 20), path)
            for first_frame in frames:
                rows, n_bytes = [], 0
                for frame in itertools.chain([first_frame], frames):
                    rows.append(frame)
                    n_bytes += sum(map(len, frame))
                    if n_bytes >= _BATCH_BYTES:
                        break
                yield pa.record_batch(
                    dict(zip(_FRAME_COLUMN_TYPES, map(list, zip(*rows))))
                )


def _iter_warc_records(
    stream: io.BufferedReader, path: str
) -> Iterator[tuple[str, bytes, bytes, bytes]]:
    """Yield each record's archive path, WARC headers, HTTP headers and payload."""
    for version in stream:
        if version.isspace():
            continue
        headers = version + b"".join(
            itertools.takewhile(lambda line: not line.isspace(), stream)
        )
        length_match = _CONTENT_LENGTH_PATTERN.search(headers)
        if not (version.startswith(b"WARC/") and length_match):
            raise ValueError(
                f"{path} holds something that is not a record: {version[:40]!r}"
            )
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{path} ends inside a record")
        body_offset = (
            _BLANK_LINE_PATTERN.search(block).end()
            if _HTTP_CONTENT_TYPE_PATTERN.search(headers)
            else 0
        )
        yield path, headers, block[:body_offset], block[body_offset:]
