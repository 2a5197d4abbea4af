"""Tests for language identification: Kneser-Ney smoothing, held-out accuracy and rejection."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import char_models, copy_shares, language_id, queries
from footfall.runtime import materialize
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df
from tests.plans import measure_shuffle_bytes


def kneser_ney_bits(training_texts, text, order):
    def extract_ngrams(doc):
        padded = "^" * (order - 1) + doc
        return [padded[n : n + order] for n in range(len(doc))]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_prob(ngram):
        if not ngram:
            return 1 / 0x110000
        order_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        backoff_prob = estimate_prob(ngram[1:])
        discounted_count = max(order_counts[ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -sum(
        math.log2(estimate_prob(ngram)) for ngram in extract_ngrams(text)
    ) / len(text)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*samples.SYLLABLES, None] * 150
    docs = [
        (n, samples.generate_text(n, 5 + n % 90, lang or "aa"))
        for n, lang in enumerate(langs)
    ]
    return make_docs_df(spark, [*docs, (None, None)], lang=pa.array([*langs, "aa"]))


@pytest.fixture(scope="module")
def trained(labelled):
    return language_id.train_language_models(labelled)


def test_cross_entropy_matches_out_of_fold_kneser_ney(spark):
    training_texts = [samples.generate_text(n, 30, "bb") for n in range(12)]
    models = language_id.train_language_models(
        make_docs_df(spark, enumerate(training_texts), lang=pa.array(["bb"] * 12))
    )
    texts = [samples.generate_text(99, 20, "bb"), "x", "unseen 😀 é", *training_texts]
    docs = make_docs_df(spark, enumerate(texts))
    fold_by_text = dict(
        docs.select("text", char_models.is_second_fold(F.col("text"))).collect()
    )
    for row in (
        language_id.identify_languages(docs, models).filter("doc_id < 6").collect()
    ):
        text = texts[row.doc_id]
        other_fold_texts = [
            doc for doc in training_texts if fold_by_text[doc] != fold_by_text[text]
        ]
        assert row.cross_entropy == pytest.approx(
            kneser_ney_bits(other_fold_texts, text, 4)
        )


def test_broadcast_and_joined_models_classify_unseen_texts(spark, labelled, trained):
    langs = [*samples.SYLLABLES] * 40
    docs = make_docs_df(
        spark,
        [(n, samples.generate_text(-n, 6 + n, lang)) for n, lang in enumerate(langs)],
    )
    joined_models = language_id.train_language_models(labelled, max_grams=3000)
    assert (
        sum(
            len(model.weights.hashes)
            for fold_models in joined_models.models.values()
            for model in fold_models
        )
        < 3000
    )
    for models in (trained, joined_models):
        rows = language_id.identify_languages(docs, models).collect()
        assert all(
            row.lang_pred == langs[row.doc_id] and not row.rejected for row in rows
        )
        assert all(0.9 < row.score <= 1 for row in rows)


def test_models_too_large_to_broadcast_give_same_predictions(spark, monkeypatch):
    monkeypatch.setattr(char_models, "_BLOCK_ENTRIES", 50_000)
    langs = ["aa"] * 60 + ["bb"] * 12 + ["cc"]
    texts = [samples.generate_text(n, 40, lang) for n, lang in enumerate(langs)]
    texts += [None, "", "x", "unseen 😀 é", texts[0]]
    texts += [samples.generate_text(n, 9, "cc") for n in range(5)]
    docs = make_docs_df(spark, enumerate(texts), lang=pa.array(langs + [None] * 10))
    broadcast_rows, joined_rows = (
        sorted(
            language_id.identify_languages(
                docs, language_id.train_language_models(docs, **kwargs)
            ).collect()
        )
        for kwargs in ({}, {"max_grams": 300})
    )
    for row, expected in zip(joined_rows, broadcast_rows, strict=True):
        assert tuple(row) == pytest.approx(tuple(expected), abs=1e-9)


def test_rejects_unknown_language_and_non_alphabetic_texts(spark, trained):
    # Synthetic gibberish, plus a script that no model was trained on.
    texts = ["x9$qz 7#kv&j " * 40, "日本語の文章です。" * 30, "12 + 34", "", None]
    invalid_docs = list(enumerate(texts, 1))
    clean_docs = [
        (None, samples.generate_text(1, 50)),
        (6, samples.generate_text(2, 700_000)),
        (7, "the"),
        (7, "the"),
    ]
    docs = make_docs_df(spark, invalid_docs + clean_docs)
    accepted_df = language_id.drop_rejected(docs, trained)
    assert to_multiset(accepted_df) == Counter(
        (*doc, *samples.CONFLICTING_COLUMNS) for doc in clean_docs
    )
    rows_by_id = {
        row.doc_id: row
        for row in language_id.identify_languages(docs, trained).collect()
    }
    assert rows_by_id[1].lang_pred in samples.SYLLABLES
    assert {(rows_by_id[n].lang_pred, rows_by_id[n].score) for n in (3, 4, 5)} == {
        ("und", 0.0)
    }


@pytest.mark.parametrize("changes", [0, 1, 6], ids=["exact", "near", "edited"])
def test_accepts_clean_texts_when_duplicates_dominate_low_resource_language(
    spark, changes
):
    langs = ["aa"] * 1150 + ["bb"] * 50
    clean_texts = [
        samples.generate_text(n, 40 + n % 90, lang) for n, lang in enumerate(langs)
    ]
    duplicates = [
        samples.replace_words(samples.generate_text(-1, 200, "bb"), n, changes)
        for n in range(600)
    ]
    # Synthetic gibberish in the low-resource language's alphabet must still be rejected.
    gibberish = "çqçè éqçéq èçqq " * 40
    labels = pa.array([*langs, *["bb"] * len(duplicates), None])
    docs = make_docs_df(
        spark, enumerate([*clean_texts, *duplicates, gibberish]), lang=labels
    )
    rows = sorted(
        language_id.identify_languages(
            docs, language_id.train_language_models(docs)
        ).collect()
    )
    assert sum(row.rejected for row in rows[: len(clean_texts)]) == 0
    assert [row.lang_pred for row in rows[: len(clean_texts)]] == langs
    assert rows[-1].rejected


def test_exact_duplicates_do_not_affect_scores_or_norms(spark):
    texts = [samples.generate_text(n, 30, "bb") for n in range(15)]
    results = []
    for training_texts in (texts, texts + texts[:1] * 63):
        docs = make_docs_df(
            spark,
            enumerate(training_texts),
            lang=pa.array(["bb"] * len(training_texts)),
        )
        models = language_id.train_language_models(docs)
        rows = sorted(language_id.identify_languages(docs, models).collect())[
            : len(texts)
        ]
        medians = [norm.median for norm in models.norms["bb"]]
        results.append(([row.cross_entropy for row in rows], medians))
    (entropies, medians), (entropies_with_duplicates, medians_with_duplicates) = results
    assert entropies_with_duplicates == pytest.approx(entropies)
    assert medians_with_duplicates == pytest.approx(medians)


def test_training_does_not_shuffle_unique_texts(spark):
    rng = random.Random(0)
    # Synthetic texts with a small alphabet, so the n-gram counts are small relative to the texts.
    texts = ["".join(rng.choices("abcd", k=50_000)) for _ in range(100)]
    docs = materialize(
        make_docs_df(spark, enumerate(texts + texts[:2]), lang=pa.array(["aa"] * 102))
    )
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, docs.repartition("doc_id").collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: language_id.train_language_models(docs))
        < full_shuffle_bytes / 4
    )


@pytest.mark.parametrize("words", [1, 1 << 19], ids=["crowded", "roomy"])
def test_duplicate_weights_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(copy_shares, "_BITMAP_WORDS", words)
    rng = random.Random(0)
    # Synthetic texts with no shared passages.
    text_counts = {rng.randbytes(200).hex(): 1 + n % 3 for n in range(150)}
    rows = [("aa", text) for text, count in text_counts.items() for _ in range(count)]
    examples = spark.createDataFrame(rows, "label string, text string")
    weighted_df = copy_shares.with_duplicate_weights(
        examples, copy_shares.count_duplicates(examples)
    )
    assert to_multiset(weighted_df) == {
        ("aa", text, 1 / count): count for text, count in text_counts.items()
    }


def test_breaks_language_ties_alphabetically(spark):
    docs = make_docs_df(spark, [(1, "same"), (2, "same")], lang=pa.array(["zz", "yy"]))
    result_df = language_id.identify_languages(
        docs, language_id.train_language_models(docs)
    )
    assert to_multiset(result_df, "lang_pred", "score") == {("yy", 0.5): 2}


@pytest.mark.parametrize("docs", [[], [(1, "word"), (None, "")]])
def test_language_is_undetermined_without_labels(spark, tmp_path, docs):
    table = samples.make_doc_table(docs, lang=pa.nulls(len(docs), pa.string()))
    result_df = queries.document_languages(
        spark, samples.write_data_dir(tmp_path, documents=table)
    )
    expected = Counter((doc_id, "und", 0.0, not text) for doc_id, text in docs)
    assert (
        to_multiset(result_df, "doc_id", "lang_pred", "score", "rejected") == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.95 * len(is_correct)
