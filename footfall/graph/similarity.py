"""Find pages with similar referrers using an exact set similarity join with prefix filtering.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators import running
from footfall.operators.joins import lookup, union_by_name
from footfall.runtime import materialize

# Very large sets are sorted in blocks. Referrers of equal frequency hash into this many blocks.
_BLOCKS_PER_TIE = 1024


def similar_pages(
    links: DataFrame, threshold: Fraction = Fraction(1, 2), min_referrers: int = 5
) -> DataFrame:
    """Return all page pairs whose referrer sets have a Jaccard similarity of ``threshold`` or more.

    Identical referrer sets are deduplicated first. Two sets are compared only if they share one of
    their least frequent referrers, as similar sets must. Hubs are the most frequent referrers, so
    they do not generate candidate pairs among the pages they link to.
    """
    referrals = materialize(links.select("curr", "prev").toDF("page", "referrer"))
    # Detect identical sets with an order-independent 128-bit fingerprint.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(i), "referrer")) for i in range(2))
    )
    page_sets = materialize(
        referrals.groupBy("page")
        .agg(fingerprint.alias("set"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_referrers)
    )
    distinct_sets = page_sets.groupBy("set", "size").agg(F.min("page").alias("page"))
    elements = materialize(
        lookup(referrals, distinct_sets, ["page"], "inner").drop("page")
    )

    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    similar_pairs = (
        _overlaps(_generate_candidate_pairs(elements, threshold), elements)
        .filter(_meets_threshold(F.col("shared"), threshold, union_size))
        .select(
            "set_a",
            "set_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
    self_pairs = distinct_sets.select("set", "set", "size", F.lit(1.0)).toDF(
        *similar_pairs.columns
    )
    return (
        union_by_name(similar_pairs, self_pairs)
        .join(page_sets.select("set", "page").toDF("set_a", "a"), "set_a")
        .join(page_sets.select("set", "page").toDF("set_b", "b"), "set_b")
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("page_a"),
            F.greatest("a", "b").alias("page_b"),
            F.col("shared").alias("shared_referrers"),
            "similarity",
        )
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _generate_candidate_pairs(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate set pairs by prefix filtering, with the smaller set first.

    With referrers sorted by ascending frequency, both sets must have enough elements remaining
    from their first shared referrer onward to reach the required overlap.
    """
    frequencies = elements.groupBy("referrer").agg(F.count("*").alias("uses"))
    size = F.col("size")
    remaining = F.col("size") - F.col("rarer")
    frequency_key = F.col("uses") * _BLOCKS_PER_TIE + F.pmod(
        F.hash("referrer"), F.lit(_BLOCKS_PER_TIE)
    )
    ranked_elements = running.with_running_aggregates(
        materialize(lookup(elements, frequencies, ["referrer"], "inner")),
        ["set"],
        F.struct(frequency_key, "referrer"),
        {"rarer": running.total(F.lit(1))},
        block=F.when(running.block_id(size) > 0, frequency_key).otherwise(0),
    )
    prefixes = materialize(
        ranked_elements.filter(_meets_threshold(remaining, threshold, size)).select(
            "referrer", "set", size, remaining.alias("left")
        )
    )
    min_overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        _meets_threshold(F.col("left"), 2 * min_overlap_ratio, size)
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        index_prefixes.toDF("referrer", "set_a", "size_a", "left_a")
        .join(prefixes.toDF("referrer", "set_b", "size_b", "left_b"), "referrer")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .filter(
            _meets_threshold(
                F.least("left_a", "left_b"), min_overlap_ratio, size_a + size_b
            )
        )
        .select("set_a", "set_b", size_a, size_b)
        .distinct()
    )


def _overlaps(candidates: DataFrame, elements: DataFrame) -> DataFrame:
    """Count each pair's ``shared`` referrers by probing the larger set with the smaller one."""
    set_referrers = elements.select("set", "referrer")
    return (
        candidates.join(set_referrers.toDF("set_a", "referrer"), "set_a")
        .join(set_referrers.toDF("set_b", "referrer"), ["set_b", "referrer"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
