"""A classifier that predicts from traffic alone whether a transition follows a hyperlink."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import sum_or_zero
from footfall.operators import navigation
from footfall.operators.joins import lookup
from footfall.runtime import materialize, materialize_and_measure


def build_link_features(edges: DataFrame) -> DataFrame:
    """Build each link's ``features``, and its ``is_hyperlink`` label where ``type`` determines it.

    The features cover the link's traffic, whether the reverse link exists, and the traffic at both
    endpoints. None of them uses ``type``.
    """
    is_hyperlink = F.when(F.col("type").isin("link", "other"), F.col("type") == "link")
    links = materialize(
        navigation.links(
            edges,
            F.bool_or(is_hyperlink).alias("is_hyperlink"),
            F.min("edge_id").alias("first_edge_id"),
            F.count("*").alias("rows"),
            F.max("n").alias("peak"),
        )
    )

    def aggregate_by_endpoint(key: str) -> DataFrame:
        totals = [
            F.count("*").alias(f"{key}_links"),
            F.sum("weight").alias(f"{key}_weight"),
        ]
        return links.groupBy(key).agg(*totals)

    reverse_links = links.select("curr", "prev", F.lit(1.0)).toDF(
        "prev", "curr", "mutual"
    )
    count_cols = [
        "weight",
        "rows",
        "peak",
        "prev_links",
        "prev_weight",
        "curr_links",
        "curr_weight",
    ]
    features = F.array(*map(F.log1p, count_cols), F.zeroifnull("mutual")).alias(
        "features"
    )
    return (
        links.join(reverse_links, ["prev", "curr"], "left")
        .transform(lookup, aggregate_by_endpoint("prev"), ["prev"])
        .transform(lookup, aggregate_by_endpoint("curr"), ["curr"])
        .select("prev", "curr", "weight", "first_edge_id", "is_hyperlink", features)
    )


def predict_hyperlink_probability(links: DataFrame, is_held_out: Column) -> DataFrame:
    """Score the held-out links with a logistic regression fitted on the remaining labelled links.

    If either class has no training examples, every link gets the smoothed hyperlink base rate.
    """
    label = F.when(~is_held_out, F.col("is_hyperlink")).cast("double")
    links, (n_examples, n_hyperlinks) = materialize_and_measure(
        links.withColumn("label", label), F.count("label"), sum_or_zero("label")
    )
    probability = F.lit((n_hyperlinks + 1) / (n_examples + 2))
    if 0 < n_hyperlinks < n_examples:
        vectors = links.select(
            "label", array_to_vector(F.col("features")).alias("features")
        )
        # Regularization makes the loss strictly convex, so the fit always converges within tol.
        model = LogisticRegression(maxIter=2**31 - 1, regParam=1e-3, tol=1e-6).fit(
            vectors.dropna()
        )
        coefficients = model.coefficients.toArray().tolist()
        terms = (
            F.col("features")[index] * coef for index, coef in enumerate(coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return links.filter(is_held_out).select(
        "prev",
        "curr",
        F.col("weight").alias("transitions"),
        "is_hyperlink",
        probability.alias("probability"),
    )


def evaluate_on_held_out(edges: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train on most labelled links, and return predictions and true labels for the held-out set."""
    is_held_out = F.col("is_hyperlink").isNotNull() & (
        F.col("first_edge_id") % holdout_modulus == 0
    )
    return predict_hyperlink_probability(build_link_features(edges), is_held_out)
