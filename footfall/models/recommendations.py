"""Recommend links that no reader has followed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import navigation, running, series
from footfall.operators.joins import lookup, union_by_name
from footfall.operators.ranking import top_k
from footfall.runtime import materialize, materialize_and_measure

# Pseudocount for smoothing each bucket's reciprocity rate towards the global rate.
_PRIOR_LINKS = 20


def recommend_links(links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` new links and their ``score`` for each page with outgoing links.

    A link from a to b can form in two ways. By preferential attachment, one of a's links targets b
    with probability proportional to b's in-degree. By reciprocity, a link from b to a is followed
    in reverse, at a rate estimated from page pairs with similar in-degrees. The score is the
    probability that either happens.

    The result is exact without a cross join: apart from reciprocal links, scores increase with
    popularity, so a page's top ``k`` are among the ``k + 1 + out-degree`` most popular pages.
    """
    outbound, inbound = F.lit(True), F.lit(False)
    prev, curr = F.col("prev"), F.col("curr")
    pairs = materialize(
        links.select(
            F.stack(F.lit(2), prev, curr, outbound, curr, prev, inbound).alias(
                "page", "other", "out"
            )
        )
        .groupBy("page", "other")
        .agg(F.bool_or("out").alias("links_to"), (~F.every("out")).alias("linked_from"))
    )
    pages, (link_count, max_out_degree) = materialize_and_measure(
        pairs.groupBy("page").agg(
            F.count_if("links_to").alias("out_links"),
            F.count_if("linked_from").alias("in_links"),
        ),
        F.sum("out_links"),
        F.max("out_links"),
    )
    targets = pages.select("page", "in_links").toDF("other", "popularity")
    top_targets = materialize(
        _rank_by_popularity(targets).filter(F.col("place") <= F.lit(max_out_degree) + k)
    )
    popular_candidates = series.explode_range(
        pages.filter(F.col("out_links") > 0), F.lit(0), F.col("out_links") + k, "place"
    ).join(top_targets, "place")

    neighbours = (
        pairs.join(pages, "page")
        .join(targets, "other")
        .withColumn("class", _in_degree_bucket())
    )
    neighbours_with_rates = lookup(
        neighbours, _compute_reciprocity_rates(neighbours), ["class"]
    )

    no_attachment_prob = F.pow(
        1 - F.max("popularity") / F.lit(link_count), F.max("out_links")
    )
    score = 1 - no_attachment_prob * (1 - F.zeroifnull(F.max("return_rate")))
    scored = (
        union_by_name(
            popular_candidates, neighbours_with_rates.filter(F.col("out_links") > 0)
        )
        .filter(F.col("page") != F.col("other"))
        .groupBy("page", F.col("other").alias("recommended_page"))
        .agg(score.alias("score"), F.count_if("links_to").alias("existing"))
        .filter(F.col("existing") == 0)
        .drop("existing")
    )
    return top_k(scored, k, [F.desc("score"), "recommended_page"], ["page"])


def evaluate_on_held_out(edges: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Recommend from the training links, and flag each match with a held-out link as a ``hit``."""
    is_held_out = (F.min("edge_id") % holdout_modulus == 0).alias("hit")
    links = materialize(navigation.links(edges, is_held_out))
    test_links = links.filter("hit").select("prev", "curr", "hit")
    return (
        recommend_links(links.filter(~F.col("hit")))
        .join(
            test_links.toDF("page", "recommended_page", "hit"),
            ["page", "recommended_page"],
            "left",
        )
        .fillna(False, ["hit"])
        .select("page", "position", "recommended_page", "score", "hit")
    )


def _rank_by_popularity(targets: DataFrame) -> DataFrame:
    """Add ``place``, each page's zero-based rank by descending in-degree."""
    block_key = F.struct(-F.col("popularity"), F.pmod(F.hash("other"), F.lit(1024)))
    aggregates = {"place": running.total(F.lit(1))}
    return running.with_running_aggregates(targets, [], "other", aggregates, block_key)


def _in_degree_bucket() -> Column:
    """Bucket both pages' in-degrees on a log scale, excluding the link being predicted."""
    target_in_degree = F.col("popularity") - F.col("links_to").cast("int")
    return F.array(F.floor(F.log1p("in_links")), F.floor(F.log1p(target_in_degree)))


def _compute_reciprocity_rates(neighbours: DataFrame) -> DataFrame:
    """Compute the smoothed fraction of reciprocated inbound links for each in-degree bucket."""
    buckets, (global_rate,) = materialize_and_measure(
        neighbours.filter("linked_from")
        .groupBy("class")
        .agg(F.count("*").alias("inbound"), F.count_if("links_to").alias("returned")),
        F.sum("returned") / F.sum("inbound"),
    )
    rate = (F.col("returned") + F.lit(global_rate) * _PRIOR_LINKS) / (
        F.col("inbound") + _PRIOR_LINKS
    )
    return buckets.select("class", rate.alias("return_rate"))
