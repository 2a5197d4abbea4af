"""Incremental exact deduplication of a growing corpus, using only built-in Spark operators.

Two streaming queries process a directory of Parquet files. The first appends each new text's digest
and locator (file and row) to a ledger. The second aggregates the ledger into non-expiring keyed
state in RocksDB: the smallest ID, the first-seen locator and a count for each digest. Texts are
never stored in state. When a digest repeats, both texts are fetched by locator and compared in
full, so a hash collision never causes a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall import runtime
from footfall.llm import tasks
from footfall.operators.joins import lookup
from footfall.sources import files
from footfall.sources.datasets import stream_parquet

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LEDGER_SCHEMA = (
    f"doc_id bigint, row_key bigint, text_sha256 string, digest binary, at {_LOCATOR_TYPE}, "
    "seen timestamp"
)
_STATE_SCHEMA = (
    f"digest binary, keeper struct<unnamed: boolean, doc_id: bigint, at: {_LOCATOR_TYPE}>, "
    f"group_size bigint, first struct<seen: timestamp, at: {_LOCATOR_TYPE}>, last_seen timestamp"
)
_COLLISION_SCHEMA = f"at {_LOCATOR_TYPE}, digest binary, text string"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": True,
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": True,
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": 256,
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": False,
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
}
_COMPARISON_BATCH_SIZE = 64


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


class DedupStream:
    """Deduplicate the Parquet files at ``source``, persisting state in the shared ``folder``.

    Files may be added between runs, but existing files must not be moved or modified. Texts are
    duplicates if they match after :func:`normalize_whitespace`; null is treated as empty. The row
    with the smallest ``doc_id`` is retained, regardless of arrival order. Null IDs sort last, and
    only one row is retained in an exact tie. Other columns are ignored.

    ``digest_bytes`` truncates the state keys. It affects performance, but never the result.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest_bytes: int = 16
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = folder
        self._digest_bytes = digest_bytes
        for table in ("ledger", "state", "collisions"):
            files.make_dirs(spark, f"{folder}/{table}")

    def catch_up(self, batch_files: int | None = None) -> DedupStream:
        """Ingest the files added since the last run, ``batch_files`` per micro-batch."""
        docs = stream_parquet(self._spark, self._source, _SOURCE_SCHEMA, batch_files)
        ledger = docs.select(
            "doc_id",
            tasks.row_key(),
            F.sha2(normalize_whitespace(tasks.text_or_empty()), 256).alias(
                "text_sha256"
            ),
            _build_row_locator(docs),
            F.current_timestamp().alias("seen"),
        ).withColumn(
            "digest", F.unhex(F.substring("text_sha256", 1, 2 * self._digest_bytes))
        )
        ledger_path = f"{self._folder}/ledger"
        self._run(
            "ledger", ledger.writeStream.format("parquet").option("path", ledger_path)
        )

        state = (
            self._spark.readStream.schema(_LEDGER_SCHEMA)
            .option("maxFileAge", "36500d")
            .parquet(ledger_path)
            .groupBy("digest")
            .agg(
                *_build_group_aggregates(),
                F.min(F.struct("seen", "at")).alias("first"),
                F.max("seen").alias("last_seen"),
            )
        )
        self._run(
            "state",
            state.writeStream.outputMode("update").foreachBatch(self._take_changes),
        )
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every row ingested so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
        """
        return self._decided().drop("row_key")

    def kept_keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``row_key`` of the retained rows."""
        return self._decided().filter("kept").select("doc_id", "row_key")

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        spark_conf = dict(_ROCKSDB_SETTINGS)
        if runtime.is_single_machine(self._spark):
            # On a single machine, having more state stores than cores only creates extra files.
            spark_conf["spark.sql.shuffle.partitions"] = (
                self._spark.sparkContext.defaultParallelism
            )
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        )
        with runtime.settings(self._spark, spark_conf):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _take_changes(self, updates: DataFrame, _: int) -> None:
        """Check a micro-batch for hash collisions, then append its state updates.

        Readers ignore any duplicate rows written by a retry.
        """
        with runtime.short_lived_scratch():
            path = f"{runtime.create_scratch_dir(self._spark, 'changes')}/rows"
            runtime.save(updates, path)
            updates = self._spark.read.schema(_STATE_SCHEMA).parquet(path)
            (high_watermark,) = (
                self._table("state", _STATE_SCHEMA)
                .agg(F.max(F.unix_micros("last_seen")))
                .first()
            )
            ledger = self._table("ledger", _LEDGER_SCHEMA)
            if high_watermark is not None:
                ledger = ledger.filter(
                    F.col("seen") > F.timestamp_micros(F.lit(high_watermark))
                )
            matches = lookup(
                ledger, updates.filter("group_size > 1"), ["digest"], "inner"
            )
            self._unequal(matches).write.mode("append").parquet(
                f"{self._folder}/collisions"
            )
            updates.write.mode("append").parquet(f"{self._folder}/state")

    def _unequal(self, matches: DataFrame) -> DataFrame:
        """Return hash collisions: rows whose text differs from the first text with their digest.

        Large duplicate groups are salted into small comparison buckets, with the first text
        replicated to each bucket.
        """
        num_buckets = F.ceil(F.col("group_size") / _COMPARISON_BATCH_SIZE)
        matches = matches.filter(F.col("at") != F.col("first.at")).withColumn(
            "lot", F.pmod(F.xxhash64("at"), num_buckets)
        )
        locator_pair = F.array(
            F.struct("at", F.lit(False).alias("is_first")),
            F.struct("first.at", F.lit(True).alias("is_first")),
        )
        locators = matches.select("digest", "lot", F.inline(locator_pair)).distinct()

        reader = self._spark.read.schema(_SOURCE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        docs = reader.parquet(self._source)
        missing_row_error = F.raise_error(
            F.concat(F.lit("A source file has changed: "), F.col("at.file"))
        )
        texts = locators.join(
            docs.select(_build_row_locator(docs), tasks.text_or_empty()), "at", "left"
        )
        texts = texts.withColumn(
            "text", normalize_whitespace(F.coalesce("text", missing_row_error))
        )
        window = Window.partitionBy("digest", "lot").orderBy(F.desc("is_first"))
        compared = texts.withColumn(
            "differs", F.col("text") != F.first("text").over(window)
        )
        return compared.filter("differs").select("at", "digest", "text")

    def _decided(self) -> DataFrame:
        ledger = self._table("ledger", _LEDGER_SCHEMA)
        # Per digest, keeper only decreases and group_size only grows, so min/max give the latest.
        groups = (
            self._table("state", _STATE_SCHEMA)
            .groupBy("digest")
            .agg(
                F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
            )
        )
        decisions = lookup(ledger, groups, ["digest"], "inner")
        collisions = self._table("collisions", _COLLISION_SCHEMA)
        if not collisions.isEmpty():
            collision_free = decisions.join(collisions, "digest", "left_anti")
            decisions = collision_free.unionByName(
                _resolve_hash_collisions(ledger, collisions.distinct())
            )
        return decisions.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("at") == F.col("keeper.at")).alias("kept"),
            "text_sha256",
            "row_key",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with a new :class:`DedupStream`, preserving all columns."""
    spark = docs.sparkSession

    def compute_retained_keys() -> DataFrame:
        folder = runtime.create_scratch_dir(spark, "dedup")
        runtime.save(tasks.select_id_and_text(docs), f"{folder}/source")
        return DedupStream(spark, f"{folder}/source", folder).catch_up().kept_keys()

    return tasks.select_rows_by_key(
        docs, tasks.run_with_scratch_cleanup(spark, compute_retained_keys)
    )


def _build_row_locator(docs: DataFrame) -> Column:
    """Build a struct of each document's source file and row index.

    The URI scheme is stripped because streaming and batch scans format it differently.
    """
    metadata = docs.metadataColumn("_metadata")
    file_path = F.regexp_replace(metadata["file_path"], "^[^/]*/+", "")
    return F.struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
        "at"
    )


def _build_group_aggregates() -> tuple[Column, Column]:
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at")
    return F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")


def _resolve_hash_collisions(ledger: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by their text."""
    colliding_rows = (
        ledger.join(collisions, "digest", "left_semi")
        .join(collisions.drop("digest"), "at", "left")
        .withColumn("text", F.array_compact(F.array("text")))
    )
    groups = colliding_rows.groupBy("digest", "text").agg(*_build_group_aggregates())
    return lookup(colliding_rows, groups, ["digest", "text"], "inner").drop("text")
