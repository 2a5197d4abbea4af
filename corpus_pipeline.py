"""Preprocess raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive stages. Each stage consumes the output
of the previous one, and all but the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    suffix_dedup,
    tasks,
    tokenizer,
)
from footfall.llm.queries import WORD_TOKENIZER
from footfall.runtime import build_session
from footfall.sources.datasets import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Documents with a null ``lang`` are excluded from training but still go through the filter.
    """
    return language_id.drop_rejected(docs, language_id.train_language_models(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Documents match when their five-word shingles reach 80% Jaccard similarity. Documents without
    words never match and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and update ``n_chars``.

    Documents that become empty are dropped. Null and empty input texts pass through unchanged.
    """
    return suffix_dedup.remove_duplicate_spans(docs, span=50, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into 4,096-token sequences.

    Returns one row per piece, with its token IDs and its position in a sequence. A null or empty
    text produces a single piece containing only the end token.
    """
    pieces = packing.tokenize_and_split(
        docs, tokenizer.get_tokenizer_path(WORD_TOKENIZER), capacity=4096, end_id=1
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids"))
    ).placements.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the
    next stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return spark.read.parquet(table_path(sf_dir, "documents"))
        _, stage = STAGES[num_stages - 1]
        return tasks.run_with_scratch_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="a folder with documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    options = parser.parse_args()
    with build_session() as spark:
        run_pipeline(spark, options.data_dir).write.parquet(options.target)


if __name__ == "__main__":
    main()
