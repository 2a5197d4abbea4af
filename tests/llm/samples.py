"""Small test corpora. All texts, URLs and vectors here are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "key",
    "digest",
    "label",
    "bits",
    "kept",
    "rest",
    "at",
    "count",
    "a.b",
)

SYLLABLES = {
    "aa": "th the an er in on re ing st ed wh ly".split(),
    "bb": "ou eau é è que ai le ment oi ç elle".split(),
    "cc": "ка ло ми ст ра не во ть ен пр".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in one of three synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Mix ordinary documents with duplicates, shared passages, nulls, repeated IDs and extreme texts."""
    passage = generate_text(-1, 60, "bb")
    base_text = generate_text(-2, 150)
    docs: list[Doc] = [(10 + n, generate_text(n, 5 + 37 * n % 200)) for n in range(30)]
    docs += [
        (100 + n, f"{generate_text(100 + n, 40)} {passage} {generate_text(200 + n, n)}")
        for n in range(12)
    ]
    docs += [(200 + n, replace_words(base_text, n, n % 4)) for n in range(12)]
    docs += [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "One"),
        (5, "one"),
        (6, "a" * 3000),
        (7, "ab" * 700 + "a" * 70),
        (8, "it's  <|endoftext|>\n\n 12 ÉTÉ 日本語 😀 \x00 x y  z." * 9),
        (-5, base_text.replace(" ", "\t \n")),
        (2**62, generate_text(7, 30_000)),
        (300, generate_text(300, 80, "cc")),
        (300, generate_text(300, 80, "cc")),
        (300, generate_text(301, 80, "cc")),
        (None, base_text),
        (None, generate_text(302, 50)),
        (None, None),
    ]
    random.Random(0).shuffle(docs)
    return docs


def make_doc_table(docs: Iterable[Doc], **more: pa.Array) -> pa.Table:
    """Build an Arrow table of documents, adding ``CONFLICTING_COLUMNS`` and any columns in ``more``."""
    docs = list(docs)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            **make_conflicting_columns(len(docs)),
            **more,
        }
    )


def make_conflicting_columns(num_rows: int) -> dict[str, pa.Array]:
    """Build a constant column of ``num_rows`` values for each name in ``CONFLICTING_COLUMNS``."""
    return {
        name: pa.array([name] * num_rows, pa.string()) for name in CONFLICTING_COLUMNS
    }


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], **more: pa.Array
) -> DataFrame:
    """Return the output of :func:`make_doc_table` as a DataFrame with multiple partitions."""
    return spark.createDataFrame(make_doc_table(docs, **more)).repartition(3)


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=20)
    return str(folder)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def rank(doc_id: int | None) -> float:
    """Return a nulls-last sort key for a document ID."""
    return float("inf") if doc_id is None else doc_id
