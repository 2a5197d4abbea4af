"""Language identification with interpolated Kneser-Ney character n-gram models.

Each language's models are estimated from the n-gram counts of all its labelled texts (Chen and
Goodman, 1998). A text is assigned the language with the lowest cross-entropy, in bits per
character, and is rejected if that is still far above the language's baseline. A text is never
scored by a model trained on it, so the same rule applies to labelled and unseen texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import char_models, copy_shares, tasks
from footfall.llm.char_models import MODEL, SYMBOL_BYTES, ngram_context, ngram_order
from footfall.operators.joins import lookup
from footfall.runtime import short_lived_scratch

UNDETERMINED = "und"

_MIN_CALIBRATION_SAMPLES = 10
# Below this many characters, sampling noise affects a text's cross-entropy more than its topic.
_STABLE_TEXT_LENGTH = 400
_MIN_SPREAD = 0.1
# Percentiles require integer frequencies, so fractional weights are scaled by this factor.
_WEIGHT_SCALE = 1 << 24
_POOLED_FOLD = 2


class EntropyBaseline(NamedTuple):
    """The typical cross-entropy of a language's texts, in bits per character."""

    median: float
    spread: float
    """The distance from the median to the 90th percentile, for long texts."""


class LanguageModels(NamedTuple):
    """The result of :func:`train_language_models`."""

    order: int
    models: char_models.NgramModelSet
    norms: dict[str, tuple[EntropyBaseline, EntropyBaseline]]
    """Per-language baselines for the two folds, each of which is scored by a different model."""


def train_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train language models on all rows with non-null ``text`` and ``lang``.

    Models with up to ``max_grams`` n-grams are broadcast; larger ones use a join and produce the
    same scores. A group of exact or near duplicates is weighted as roughly one text, in both the
    models and the baselines. A language with too few texts for a baseline never causes a rejection.
    """
    if order < 2:
        raise ValueError(
            f"Kneser-Ney smoothing needs an order of at least 2, not {order}"
        )
    labelled = docs.select(
        F.col("lang").cast("string").alias("label"), tasks.text_or_empty()
    ).dropna()
    duplicate_counts = copy_shares.count_duplicates(labelled)
    weighted = copy_shares.with_duplicate_weights(labelled, duplicate_counts)
    estimates = tasks.run_with_scratch_cleanup(
        docs.sparkSession,
        lambda: estimate_kneser_ney(char_models.count_ngrams(weighted, order), order),
    )
    models = char_models.build_models(estimates, max_grams)
    with short_lived_scratch():
        return LanguageModels(
            order,
            models,
            _compute_entropy_baselines(labelled, duplicate_counts, models, order),
        )


def estimate_kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted ``weight`` of n-grams of every order from the highest-order counts.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols. Each
    order's discount is ``n1 / (n1 + 2 n2)``, where ``n1`` and ``n2`` count its n-grams seen once
    and twice, with add-one smoothing.
    """
    suffixes = counts.select(
        *MODEL, char_models.explode_suffixes(range(2, order + 1))
    ).distinct()
    lower_order_gram = F.substring(
        "gram", SYMBOL_BYTES + 1, order * SYMBOL_BYTES
    ).alias("gram")
    ngrams = counts.unionByName(suffixes.groupBy(*MODEL, lower_order_gram).count())
    ngrams = ngrams.withColumn("order", ngram_order())
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy(*MODEL, "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_total = F.sum("count").over(Window.partitionBy(*MODEL, ngram_context()))
    weight = (F.col("count") - F.col("discount")) / context_total
    return lookup(ngrams, discounts, [*MODEL, "order"]).select(
        *MODEL, "gram", weight.alias("weight")
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _length_tolerance_factor(text: Column) -> Column:
    """Return the spread of cross-entropy at this text's length, relative to that of long texts."""
    return F.sqrt(1 + _STABLE_TEXT_LENGTH / F.greatest(F.length(text), F.lit(1)))


def _compute_entropy_baselines(
    labelled: DataFrame,
    duplicate_counts: DataFrame,
    models: char_models.NgramModelSet,
    order: int,
) -> dict[str, tuple[EntropyBaseline, EntropyBaseline]]:
    if not models:
        return {}
    text, labels = F.col("text"), list(models)
    label_entropy = F.get(
        "bits", F.array_position(F.lit(labels), F.col("label")).cast("int") - 1
    )
    scored = tasks.checkpoint(
        char_models.with_cross_entropy(
            labelled.filter(_has_letter(text)), models, order, text
        ).select(
            "label",
            char_models.is_second_fold(text).cast("int").alias("half"),
            copy_shares.key(),
            label_entropy.alias("bits"),
            _length_tolerance_factor(text).alias("leeway"),
        )
    )
    # Join the weights after scoring to avoid shuffling the texts.
    scored = copy_shares.join_duplicate_weights(scored, duplicate_counts)
    scored = tasks.checkpoint(
        scored.withColumn("parts", F.ceil(F.col("share") * _WEIGHT_SCALE))
    )
    scored = scored.withColumn("half", F.explode(F.array("half", F.lit(_POOLED_FOLD))))
    # Rounding bounds the number of distinct values that an exact percentile holds in memory.
    median_entropy = F.percentile(F.round("bits", 2), 0.5, F.col("parts"))
    medians = scored.groupBy(*MODEL).agg(median_entropy.alias("median"))
    deviation = F.round((F.col("bits") - F.col("median")) / F.col("leeway"), 2)
    fold_stats = (
        lookup(scored, medians, MODEL)
        .groupBy(*MODEL, "median")
        .agg(F.percentile(deviation, 0.9, F.col("parts")), F.sum("parts"))
    )
    baselines = {
        (label, fold): EntropyBaseline(median, max(spread, _MIN_SPREAD))
        for label, fold, median, spread, total_weight in fold_stats.collect()
        if total_weight >= _MIN_CALIBRATION_SAMPLES * _WEIGHT_SCALE
    }
    # A fold with too few texts falls back to its language's pooled baseline.
    return {
        label: (baselines.get((label, 0), pooled), baselines.get((label, 1), pooled))
        for (label, fold), pooled in baselines.items()
        if fold == _POOLED_FOLD
    }


def identify_languages(
    docs: DataFrame, trained: LanguageModels, tolerance: float = 5.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected``.

    ``score``, from 0 to 1, is the predicted language's normalized likelihood, temperature-scaled so
    that the log-odds grow with the square root of the text length. A text is ``rejected``, but
    keeps its prediction, if it is more than ``tolerance`` spreads above that language's baseline.

    A text that is null or has no letters is ``und``, scores 0 and is rejected. If there are no
    models, all other texts are also ``und``, but not rejected. Ties go to the first language in
    sort order. Null and duplicate ids pass through, and other columns are ignored.
    """
    return _classify_documents(
        tasks.select_id_and_text(docs), trained, tolerance
    ).select("row.doc_id", "verdict.*")


def drop_rejected(
    docs: DataFrame, trained: LanguageModels, tolerance: float = 5.0
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving all columns unchanged."""
    return (
        _classify_documents(docs, trained, tolerance)
        .filter(~F.col("verdict.rejected"))
        .select("row.*")
    )


def _classify_documents(
    docs: DataFrame, trained: LanguageModels, tolerance: float
) -> DataFrame:
    df = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    df = char_models.with_cross_entropy(df, trained.models, trained.order, text)
    df = df.withColumn("least", F.when(_has_letter(text), F.array_min("bits")))
    min_entropy = F.col("least")
    best_index = F.array_position("bits", min_entropy).cast("int") - 1

    def select_for_prediction(values: list, dtype: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{dtype}>"), best_index)

    baselines = [
        trained.norms.get(label, [EntropyBaseline(0.0, float("inf"))] * 2)
        for label in trained.models
    ]

    def get_threshold(fold: int) -> Column:
        median, spread = (
            select_for_prediction([pair[fold][i] for pair in baselines], "double")
            for i in (0, 1)
        )
        return median + tolerance * spread * _length_tolerance_factor(text)

    is_outlier = min_entropy > F.when(
        char_models.is_second_fold(text), get_threshold(1)
    ).otherwise(get_threshold(0))
    inverse_temperature = F.sqrt(F.length(text))
    likelihood_ratios = F.transform(
        "bits",
        lambda entropy: F.pow(2.0, (min_entropy - entropy) * inverse_temperature),
    )
    normalizer = F.aggregate(likelihood_ratios, F.lit(0.0), lambda acc, x: acc + x)
    prediction = F.struct(
        F.coalesce(
            select_for_prediction(list(trained.models), "string"), F.lit(UNDETERMINED)
        ).alias("lang_pred"),
        min_entropy.alias("cross_entropy"),
        F.coalesce(F.try_divide(F.lit(1.0), normalizer), F.lit(0.0)).alias("score"),
        F.coalesce(is_outlier, ~_has_letter(text)).alias("rejected"),
    )
    return df.select("row", prediction.alias("verdict"))
