"""Filter URLs with allow/block rules, falling back to a likelihood ratio when no rule matches.

One variable-order Markov model is trained on the URLs the rules allow, and another on those they
block. Witten-Bell smoothing interpolates all context lengths and rare contexts are pruned, so each
character is predicted from the longest history the data supports. A URL's ``log_ratio`` is the
difference between its two per-character log-likelihoods. Platt scaling, fitted on out-of-sample
scores of the training examples, converts that to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import char_models, tasks
from footfall.llm.char_models import MODEL

ALLOW, BLOCK = "allow", "block"

_NEWTON_STEPS = 50


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Ties go to the rule listed first.
    """
    return _match_rules(pages, rules).drop("text")


def _match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the columns of :func:`apply_rules`, plus the full URL as ``text``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), url.alias("text")
    )
    return parsed.withColumn("match", match).select(
        "page_id", "host", "path", "match.*", "text"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    order: int = 6,
    min_context_count: int = 3,
    max_grams: int = 1_000_000,
) -> DataFrame:
    """Classify URLs, returning the columns of :func:`apply_rules` with a ``verdict`` for every row.

    Rules match only the host and path. The models train on and score the full URL, including its
    query string and fragment, with or without a scheme.

    ``block_probability`` is calibrated for equal class priors, and a URL that matches no rule is
    blocked if it exceeds ``threshold``. A context needs at least ``min_context_count`` occurrences.
    Models with up to ``max_grams`` n-grams are broadcast; larger ones get the same scores via a join.

    A URL defaults to allowed, with a ``log_ratio`` of 0 and a probability of 0.5, if it is null or
    empty, or if the rules labelled no examples of one class. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    urls = _match_rules(pages, rules)
    examples = (
        urls.select("verdict", "text", F.lit(1.0))
        .toDF("label", "text", "share")
        .dropna()
    )
    estimates = estimate_witten_bell(
        char_models.count_ngrams(examples, order), order, min_context_count
    )
    models = char_models.build_models(tasks.checkpoint(estimates), max_grams)
    scored = tasks.checkpoint(_with_log_ratio(urls, models, order).drop("text"))
    slope, intercept = _calibrate(scored)

    ratio = F.col("log_ratio")
    probability = F.when(ratio == 0, 0.5).otherwise(
        1 / (1 + F.exp(-slope * ratio - intercept))
    )
    prediction = F.when((ratio != 0) & (probability > threshold), BLOCK).otherwise(
        ALLOW
    )
    output_cols = {
        "verdict": F.coalesce("verdict", prediction),
        "block_probability": probability,
    }
    return scored.withColumns(output_cols)


def estimate_witten_bell(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Estimate the ``weight`` of n-grams of all orders, with one escape per distinct successor."""
    ngrams = (
        counts.select(
            *MODEL, "count", char_models.explode_suffixes(range(1, order + 1))
        )
        .groupBy(*MODEL, "gram")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy(*MODEL, char_models.ngram_context())
    total = F.sum("count").over(context_window)
    n_successors = F.count("*").over(context_window)
    return (
        ngrams.withColumns(
            {"seen": total, "weight": F.col("count") / (total + n_successors)}
        )
        .filter((F.col("seen") >= min_context_count) | (char_models.ngram_order() == 1))
        .drop("seen")
    )


def _with_log_ratio(
    df: DataFrame, models: char_models.NgramModelSet, order: int
) -> DataFrame:
    """Add the block-versus-allow log-likelihood ratio of ``text``, in bits per character."""
    if not {ALLOW, BLOCK} <= set(models):
        return df.withColumn("log_ratio", F.lit(0.0))
    allow_bits, block_bits = (
        F.col("bits")[list(models).index(label)] for label in (ALLOW, BLOCK)
    )
    scored = char_models.with_cross_entropy(df, models, order, F.col("text"))
    return scored.withColumn("log_ratio", allow_bits - block_bits).drop("bits")


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic slope and intercept to binned log ratios; (1, 0) if a class is missing."""
    examples = scored.filter(F.col("verdict").isNotNull())
    bins = sorted(
        examples.groupBy("verdict", F.round("log_ratio", 2)).count().collect()
    )
    if len({label for label, _, _ in bins}) < 2:
        return 1.0, 0.0
    labels, ratios, counts = map(np.array, zip(*bins))
    is_blocked = labels == BLOCK
    class_size = np.where(
        is_blocked, counts[is_blocked].sum(), counts[~is_blocked].sum()
    )
    # Platt's smoothed targets keep the coefficients finite when the classes are separable.
    targets = np.where(is_blocked, class_size + 1, 1) / (class_size + 2)
    weights = counts / class_size
    features = np.column_stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        gradient = features.T @ (weights * (targets - probabilities))
        coefficients += np.linalg.solve(hessian + 1e-9 * np.eye(2), gradient)
    return float(coefficients[0]), float(coefficients[1])
