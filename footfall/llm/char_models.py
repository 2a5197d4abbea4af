"""Interpolated character n-gram models, counted with Spark and stored in sorted hash arrays.

A ``gram`` is an n-gram encoded as a binary of 32-bit code points. Formatting is irrelevant to a
text's class, so texts are lowercased and their whitespace is collapsed. Every smoothing method
here has the form

    P(c | context) = weight(context c) + backoff(context) * P(c | shorter context)

so an estimator only has to provide each n-gram's ``weight``. A context's backoff is the remaining
probability mass: 1 minus the sum of its n-grams' weights.

N-grams are never pruned. Small models are broadcast. Larger ones stay in a table, and each block
of texts is joined with only the entries it needs. Both strategies produce the same scores.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import arrays, tasks
from footfall.operators.joins import lookup

SYMBOL_BYTES = 4
MODEL = ("label", "half")
"""The key columns that identify which model an n-gram belongs to."""

_START = 0x110000
# Base probability of a character that was not seen in any context.
_UNSEEN = 1 / _START
_LEAST_BACKOFF = float(np.finfo(float).eps)
_ROUNDING_NOISE = 1e-6
_BATCH_BYTES = 8 << 20
_SYMBOLS_AT_ONCE = 1 << 20
# Text blocks are sized to need at most roughly this many model entries each.
_BLOCK_ENTRIES = 1 << 23


def ngram_order() -> Column:
    """Return the number of symbols in ``gram``."""
    return (F.length("gram") / SYMBOL_BYTES).cast("int")


def ngram_context() -> Column:
    """Return ``gram`` without its last symbol."""
    return F.substring("gram", 1, F.length("gram") - SYMBOL_BYTES)


def explode_suffixes(lengths: Sequence[int]) -> Column:
    """Explode ``gram`` into one row per suffix of the given lengths."""
    byte_sizes = [length * SYMBOL_BYTES for length in lengths]
    return F.explode(
        F.array(*(F.substring("gram", -size, size) for size in byte_sizes))
    ).alias("gram")


def is_second_fold(text: Column) -> Column:
    """Return whether a text hashes to the second of two folds. Duplicates share a fold."""
    return F.xxhash64(text) < 0


def count_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Count the n-grams ending at each character of ``text``, per ``label``.

    Each fold (``half``) is counted separately, so that every text can be scored by a model that was
    not trained on it. Otherwise, leakage would make low-quality training examples score well.

    Rows are weighted by ``share``. Counts are rounded up, so that no n-gram is lost.
    """
    with_fold = rows.select(
        "label", is_second_fold(F.col("text")).alias("half"), "text", "share"
    )
    schema = "label string, half boolean, gram binary, count double"
    partial_counts = tasks.map_batches(with_fold, _count, schema, order)
    count = F.greatest(F.ceil(F.sum("count") - _ROUNDING_NOISE), F.lit(1))
    return tasks.checkpoint(
        partial_counts.groupBy(*MODEL, "gram").agg(count.alias("count"))
    )


def normalize_texts(texts: arrays.ArrowColumn) -> list[str]:
    """Lowercase the texts and collapse whitespace to single spaces between words."""
    decoded = (
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    )
    return [" ".join(text.lower().split()) for text in decoded]


def _to_padded_code_points(
    texts: arrays.ArrowColumn, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points with ``order - 1`` start symbols before each text, and the text offsets."""
    normalized = normalize_texts(texts)
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, normalized), np.int64) + order - 1
    )
    padded = (" " * (order - 1)).join(["", *normalized])
    symbols = np.frombuffer(bytearray(padded, "utf-32-le"), "<u4")
    symbols[offsets[:-1, None] + np.arange(order - 1)] = _START
    return symbols, offsets


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of symbols."""
    hashes = np.full(len(ngrams), arrays.GOLDEN_RATIO_64)
    for column in ngrams.T:
        hashes ^= column
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _iter_distinct_ngrams(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Dictionary-encode n-grams in chunks, yielding the start offset, codes and distinct n-grams."""
    for start in range(0, len(symbols) - order + 1, _SYMBOLS_AT_ONCE):
        chunk = symbols[start : start + _SYMBOLS_AT_ONCE + order - 1]
        ngrams = np.lib.stride_tricks.sliding_window_view(chunk, order)
        codes, hashes = pd.factorize(_hash_ngrams(ngrams), size_hint=1 << 16)
        indices = np.empty(len(hashes), np.int64)
        indices[codes] = np.arange(len(codes))
        yield start, codes, ngrams[indices]


def _group_indices_by_model(
    rows: pa.Table | pa.RecordBatch,
) -> list[tuple[tuple[str, bool], np.ndarray]]:
    return sorted(rows.select(MODEL).to_pandas().groupby(list(MODEL)).indices.items())


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_by_text_size(batches, _BATCH_BYTES):
        for (label, fold), row_indices in _group_indices_by_model(batch):
            symbols, offsets = _to_padded_code_points(
                batch["text"].take(row_indices), order
            )
            sample_weights = batch["share"].take(row_indices).to_numpy()
            for start, codes, ngrams in _iter_distinct_ngrams(symbols, order):
                lengths = np.diff((offsets - start).clip(0, len(codes)))
                is_valid = ngrams[:, -1] != _START
                count = int(is_valid.sum())
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, count),
                        "half": pa.repeat(bool(fold), count),
                        "gram": arrays.to_binary_array(
                            ngrams[is_valid].ravel(), np.arange(count + 1) * order
                        ),
                        "count": np.bincount(codes, np.repeat(sample_weights, lengths))[
                            is_valid
                        ],
                    }
                )


class SortedHashLookup(NamedTuple):
    """A lookup table that uses binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramModel(NamedTuple):
    """The n-gram weights and context backoffs for one label."""

    weights: SortedHashLookup
    backoffs: SortedHashLookup


class NgramModelSet(dict[str, tuple[NgramModel, ...]]):
    """Maps each label to its two fold models. If a fold is empty, the other's model is reused.

    Models too large to broadcast are stored in the ``entries`` DataFrame instead.
    """

    entries: DataFrame | None = None


def build_models(estimates: DataFrame, max_grams: int) -> NgramModelSet:
    """Build the models from the stored ``weight`` of each n-gram.

    They are collected to the driver if they have at most ``max_grams`` n-grams in total, and are
    otherwise checkpointed to scratch storage.
    """
    model_sizes = sorted(estimates.groupBy(*MODEL).count().collect())
    folds_by_label: dict[str, list[bool]] = {}
    for label, fold, _ in model_sizes:
        folds_by_label.setdefault(label, []).append(fold)
    if sum(size for _, _, size in model_sizes) > max_grams:
        models = NgramModelSet.fromkeys(folds_by_label, ())
        single_fold_labels = [
            label for label, folds in folds_by_label.items() if len(folds) == 1
        ]
        models.entries = tasks.checkpoint(_entries(estimates, single_fold_labels))
        return models
    table = estimates.select(*MODEL, "gram", "weight").toArrow().combine_chunks()
    models_by_key = {
        key: _build_model(table.take(indices).sort_by("gram"))
        for key, indices in _group_indices_by_model(table)
    }
    return NgramModelSet(
        (label, (models_by_key[label, folds[0]], models_by_key[label, folds[-1]]))
        for label, folds in folds_by_label.items()
    )


def _entries(estimates: DataFrame, single_fold_labels: Sequence[str]) -> DataFrame:
    """Return each ``gram`` with its ``weight``, context ``backoff`` and the fold (``half``) it scores.

    Labels in ``single_fold_labels`` have only one model, which scores both folds.
    """
    remaining_mass = F.greatest(1 - F.sum("weight"), F.lit(_LEAST_BACKOFF)).alias(
        "backoff"
    )
    backoffs = estimates.groupBy(*MODEL, ngram_context().alias("gram")).agg(
        remaining_mass
    )
    entries = estimates.select(*MODEL, "gram", "weight").join(
        backoffs, [*MODEL, "gram"], "full"
    )
    scored_folds = F.when(
        F.col("label").isin(*single_fold_labels), F.lit([False, True])
    )
    return entries.withColumn(
        "half", F.explode(scored_folds.otherwise(F.array(~F.col("half"))))
    )


def _hash_ngrams_and_contexts(
    ngrams: arrays.ArrowColumn,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of mixed-order n-grams and of their contexts."""
    orders = pc.binary_length(ngrams).to_numpy() // SYMBOL_BYTES
    hashes, context_hashes = np.zeros((2, len(ngrams)), np.uint64)
    for order, count in zip(*np.unique(orders, return_counts=True)):
        mask = orders == order
        symbols = (
            arrays.flatten_bytes(ngrams.filter(mask))[0]
            .view("<u4")
            .reshape(count, order)
        )
        hashes[mask], context_hashes[mask] = _hash_ngrams(symbols), _hash_ngrams(
            symbols[:, :-1]
        )
    return hashes, context_hashes


def _build_model(ngrams: pa.Table) -> NgramModel:
    hashes, context_hashes = _hash_ngrams_and_contexts(ngrams["gram"])
    weights = ngrams["weight"].to_numpy()
    sort_indices = np.argsort(hashes)
    context_hashes, context_indices = np.unique(context_hashes, return_inverse=True)
    backoffs = (1 - np.bincount(context_indices, weights)).clip(min=_LEAST_BACKOFF)
    return NgramModel(
        SortedHashLookup(hashes[sort_indices], weights[sort_indices]),
        SortedHashLookup(context_hashes, backoffs),
    )


def _build_partial_model(entries: pa.Table) -> NgramModel:
    """Build a partial model from a subset of its entries."""
    hashes, _ = _hash_ngrams_and_contexts(entries["gram"])
    sort_indices = np.argsort(hashes)
    weights, backoffs = (
        SortedHashLookup(
            hashes[sort_indices],
            entries[column].fill_null(default).to_numpy()[sort_indices],
        )
        for column, default in (("weight", 0.0), ("backoff", 1.0))
    )
    return NgramModel(weights, backoffs)


def compute_ngram_bits(models: Sequence[NgramModel], ngrams: np.ndarray) -> np.ndarray:
    """Compute ``-log2 P(last symbol | context)`` for each model and n-gram."""
    probs = np.full((len(models), len(ngrams)), _UNSEEN)
    for length in range(1, ngrams.shape[1] + 1):
        hashes, ngram_indices = np.unique(
            _hash_ngrams(ngrams[:, -length:]), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            _hash_ngrams(ngrams[:, -length:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs.get(context_hashes, 1.0)[context_indices]
            model_probs += model.weights.get(hashes, 0.0)[ngram_indices]
    return -np.log2(probs)


def _compute_cross_entropies(
    models: Sequence[NgramModel], order: int, texts: pa.Array
) -> np.ndarray:
    symbols, offsets = _to_padded_code_points(texts, order)
    totals = np.zeros((len(models), len(texts)))
    for start, codes, ngrams in _iter_distinct_ngrams(symbols, order):
        bounds = (offsets - start).clip(0, len(codes))
        text_indices = np.flatnonzero(np.diff(bounds))
        for total, bits in zip(
            totals, compute_ngram_bits(models, ngrams) * (ngrams[:, -1] != _START)
        ):
            total[text_indices] += np.add.reduceat(bits[codes], bounds[text_indices])
    return (totals / np.maximum(np.diff(offsets) - order + 1, 1)).T


def with_cross_entropy(
    rows: DataFrame, models: NgramModelSet, order: int, text: Column
) -> DataFrame:
    """Add ``bits``, the full text's cross-entropy in bits per character for each label (0 if empty).

    Each text is scored out of fold, by the models trained on the other fold.
    """
    if models.entries is None:
        return rows.withColumn(
            "bits", _score_with_broadcast(rows.sparkSession, models, order, text)
        )
    digest = F.unhex(F.sha2(text, 256))
    texts = rows.select(digest.alias("_digest"), text.alias("text"))
    scores = tasks.run_with_scratch_cleanup(
        rows.sparkSession, lambda: _score_with_join(texts, models, order)
    )
    return (
        rows.withColumn("_digest", digest)
        .join(scores, "_digest", "left")
        .drop("_digest")
    )


def _score_with_join(texts: DataFrame, models: NgramModelSet, order: int) -> DataFrame:
    """Compute ``bits`` for each distinct text, keyed by its digest."""
    texts, (symbol_count,) = tasks.checkpoint_with_metrics(
        texts.distinct(), F.sum(F.length("text"))
    )
    block_count = 1 + (symbol_count or 0) * order * len(models) // _BLOCK_ENTRIES
    block_id = F.pmod(F.xxhash64("_digest"), F.lit(block_count))
    texts = texts.withColumns(
        {"block": block_id, "half": is_second_fold(F.col("text"))}
    )
    group_keys = ["block", "half"]
    required_ngrams = tasks.map_groups(
        texts,
        group_keys,
        _list_required_ngrams,
        "block bigint, half boolean, gram binary",
        order,
    )
    matched_entries = lookup(required_ngrams, models.entries, ["half", "gram"], "inner")
    schema = "_digest binary, bits array<double>"
    return tasks.map_cogroups(
        texts, matched_entries, group_keys, _score_block, schema, list(models), order
    )


def _list_required_ngrams(block: pa.Table, order: int) -> pa.Table:
    """List the distinct n-grams and contexts needed to score a block, including the empty context."""
    symbols, _ = _to_padded_code_points(block["text"], order)
    chunks = [pa.array([b""])]
    for length in range(1, order + 1):
        for _, _, ngrams in _iter_distinct_ngrams(symbols, length):
            chunks.append(
                arrays.to_binary_array(
                    ngrams.ravel(), np.arange(len(ngrams) + 1) * length
                )
            )
    required_ngrams = pa.chunked_array(chunks).unique()
    key_columns = {
        key: pa.repeat(block[key][0], len(required_ngrams)) for key in ("block", "half")
    }
    return pa.table({**key_columns, "gram": required_ngrams})


def _score_block(
    block: pa.Table, entries: pa.Table, labels: Sequence[str], order: int
) -> pa.Table:
    scoring_models = [
        _build_partial_model(entries.filter(pc.equal(entries["label"], label)))
        for label in labels
    ]
    bits = _compute_cross_entropies(
        scoring_models, order, arrays.to_contiguous(block["text"])
    )
    bits_column = arrays.to_list_array(
        bits.ravel(), np.arange(len(block) + 1) * len(labels)
    )
    return pa.table({"_digest": block["_digest"], "bits": bits_column})


def _score_with_broadcast(
    spark: SparkSession, models: NgramModelSet, order: int, text: Column
) -> Column:
    tasks.prepare_workers(spark)
    broadcast_models = spark.sparkContext.broadcast(list(models.values()))

    def score_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(broadcast_models.value)))
        for start, stop in arrays.iter_slices(
            arrays.flatten_bytes(texts)[1], _BATCH_BYTES
        ):
            for fold in (False, True):
                row_indices = start + np.flatnonzero(
                    folds[start:stop].to_numpy(False) == fold
                )
                scoring_models = [
                    fold_models[not fold] for fold_models in broadcast_models.value
                ]
                bits[row_indices] = _compute_cross_entropies(
                    scoring_models, order, texts.take(row_indices)
                )
        return arrays.to_list_array(
            bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1]
        )

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        yield from itertools.starmap(score_batch, batches)
        tasks.release_memory()

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on its result.
    return F.arrow_udf(score_batches, "array<double>").asNondeterministic()(
        text, is_second_fold(text)
    )
