"""Reports that run each corpus operator on a data directory, replacing large outputs with digests.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Some reports have an
equivalent DuckDB SQL query defined next to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    chunked_bpe,
    language_id,
    packing,
    suffix_dedup,
    token_files,
    tokenizer,
    url_filter,
    warc,
)
from footfall.llm.exact_dedup import DedupStream
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.neighbours import VectorIndex
from footfall.llm.tasks import checkpoint
from footfall.llm.url_filter import ALLOW, BLOCK, Rule
from footfall.runtime import create_scratch_dir
from footfall.sources.datasets import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and report per-document statistics."""
    return suffix_dedup.find_duplicate_spans(
        _table(spark, data_dir, "documents"), span=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _table(spark, data_dir, "documents")
    tokenizer_path = tokenizer.get_tokenizer_path(BYTE_TOKENIZER)
    return chunked_bpe.encode(docs, tokenizer_path, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to similarity."""
    return url_filter.classify_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the top 20 inner products of each vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return VectorIndex(vectors, k=20).search(vectors.filter(F.col("vec_id") % 20 == 0))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER equal > 1 AS is_revisit,
           first_value(page_id) OVER equal AS first_id
    FROM payloads
    WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN first_id END AS refers_to
FROM ranked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each assembled capture."""
    manifest = warc.write(
        _table(spark, data_dir, "pages"), create_scratch_dir(spark, "archives")
    )
    metadata_fields = F.when(
        F.col("type") == "metadata", F.col("payload").cast("string")
    )
    records = warc.read_records(manifest).select(
        "record_id",
        "type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        F.when(F.col("type") == "response", F.col("payload_sha256")).alias(
            "payload_digest"
        ),
        warc.extract_header_field(metadata_fields, "page-id")
        .cast("bigint")
        .alias("page_id"),
    )
    payload_record = F.coalesce("original", "response")
    captures = checkpoint(
        warc.assemble_captures(records).select(
            "capture_id",
            F.get("metadata", 0)["page_id"].alias("page_id"),
            payload_record["payload_bytes"].alias("payload_bytes"),
            payload_record["payload_digest"].alias("payload_digest"),
            F.col("response.type").alias("record_type"),
            payload_record["record_id"].alias("stored_in"),
        )
    )
    page_id_lookup = captures.select("capture_id", "page_id").toDF(
        "stored_in", "holder"
    )
    return captures.join(page_id_lookup, "stored_in", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, and return each piece's placement."""
    docs = _table(spark, data_dir, "documents")
    tokenizer_path = tokenizer.get_tokenizer_path(WORD_TOKENIZER)
    pieces = packing.tokenize_and_split(docs, tokenizer_path, capacity=4096, end_id=1)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checksummed, capacity=4096).placements


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(plain) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY plain)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, and report the retained copy of each document."""
    source_path = table_path(data_dir, "documents")
    state_dir = create_scratch_dir(spark, "dedup")
    return DedupStream(spark, source_path, state_dir).catch_up().decisions()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each with a checksum."""
    docs = _table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    token_files.write(
        docs, output_dir, tokenizer.get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return (
        token_files.read(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 90% on 3-word shingles."""
    return JaccardJoin(
        _table(spark, data_dir, "documents"), width=3, percent=90
    ).components()


def _is_held_out() -> Column:
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = _table(spark, data_dir, "documents")
    trained = language_id.train_language_models(docs.filter(~_is_held_out()))
    predictions = language_id.identify_languages(docs, trained).withColumn(
        "held_out", _is_held_out()
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
