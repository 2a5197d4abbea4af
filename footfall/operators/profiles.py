"""Data profiling, field quality and feed coverage reports for parsed pageview logs."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.columns import prevent_filter_pushdown, sum_or_zero
from footfall.functions.json_values import FIELD_NAMES, PAGEVIEW_SCHEMA
from footfall.operators import logs, series
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_k
from footfall.runtime import materialize

_LABEL_KEY = ("section", "label")
_FIELD_TYPES = {
    field.name: field.dataType.simpleString().upper() for field in PAGEVIEW_SCHEMA
}


def _member_type(name: str) -> Column:
    """Return a record field's type: ``VOID`` if its value is null, or null if it is absent."""
    positional_type = F.when(F.col(name).isNull(), "VOID").otherwise(_FIELD_TYPES[name])
    return F.when(F.col("outcome") == "positional", positional_type).otherwise(
        logs.json_document()[name].type_name()
    )


def _percent(count: Column) -> Column:
    return F.coalesce(F.try_divide(count * 100.0, "records"), F.lit(0.0))


def profile_records(
    parsed: DataFrame, max_projects: int = 5, max_pages: int = 10
) -> DataFrame:
    """Compute record count, field completeness, most frequent projects and pages, and mean bytes.

    A field with a null value counts as present. Ties are broken by first occurrence, ordered by
    ``source_file`` and ``line_pos``. A null page is ranked but omitted from the output. All counts
    are computed in one pass, and totals are rolled up from the per-project counts.
    """
    presence_flags = {
        f"has_{name}": _member_type(name).isNotNull() for name in FIELD_NAMES
    }
    labels = F.stack(
        F.lit(2), F.lit("project"), F.col("project"), F.lit("page"), F.col("page")
    )
    occurrences = (
        parsed.filter(logs.is_record())
        .withColumns({**presence_flags, "seen": F.struct("source_file", "line_pos")})
        .select(labels.alias(*_LABEL_KEY), "seen", "bytes", *presence_flags)
    )
    counts = materialize(
        occurrences.groupBy(*_LABEL_KEY).agg(
            F.count("*").alias("records"),
            sum_or_zero("bytes").alias("bytes"),
            *(F.count_if(name).alias(name) for name in presence_flags),
        )
    )
    ranked = _top_labels_by_frequency(
        counts, occurrences, {"project": max_projects, "page": max_pages}
    )

    totals = counts.filter(F.col("section") == "project").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("records", "bytes", *presence_flags)
        )
    )
    metrics = F.array(
        _metric_struct("records", F.col("records")),
        *(
            _metric_struct(
                "completeness", _percent(F.col(f"has_{name}")), position, name
            )
            for position, name in enumerate(FIELD_NAMES, 1)
        ),
        _metric_struct("bytes", F.try_divide("bytes", "records")),
    )
    top_labels = ranked.filter(
        F.col("label").isNotNull() | (F.col("section") == "project")
    )
    return union_by_name(totals.select(F.inline(metrics)), top_labels)


def _top_labels_by_frequency(
    counts: DataFrame, occurrences: DataFrame, limits: dict[str, int]
) -> DataFrame:
    """Return the most frequent labels in each section, up to that section's limit.

    Tracking every label's first occurrence would force the count aggregation to sort all records.
    Instead, the logs are rescanned only for tied top labels, which are rare in large logs.
    """
    max_limit = max(limits.values())
    top_counts = top_k(
        counts.select("section", "records"),
        max_limit + 1,
        [F.desc("records")],
        ["section"],
    )
    labels_per_frequency = Counter(
        (section, records)
        for section, position, records in top_counts.collect()
        if position <= limits[section] + 1
    )
    tie_conditions = [
        (F.col("section") == section) & (F.col("records") == records)
        for (section, records), label_count in labels_per_frequency.items()
        if label_count > 1
    ]
    order_by = [F.desc("records")]
    if tie_conditions:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*_LABEL_KEY).alias("key")
        tied_keys = counts.filter(reduce(or_, tie_conditions)).select(join_key)
        first_seen = materialize(
            occurrences.select(join_key, "seen")
            .join(tied_keys, "key")
            .groupBy("key")
            .agg(F.min("seen").alias("seen"))
        )
        counts = counts.select("*", join_key).join(first_seen, "key", "left")
        order_by.append(F.col("seen"))

    limit_map = F.create_map(
        *(F.lit(item) for entry in limits.items() for item in entry)
    )
    ranked = top_k(counts, max_limit, order_by, ["section"])
    return ranked.filter(F.col("position") <= limit_map[F.col("section")]).select(
        "section", "position", "label", F.col("records").cast("double").alias("amount")
    )


def _metric_struct(
    section: str, amount: Column, position: int = 1, label: str | None = None
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(position).alias("position"),
        F.lit(label).cast("string").alias("label"),
        amount.cast("double").alias("amount"),
    )


def compute_field_quality(parsed: DataFrame) -> DataFrame:
    """Count present, null and mistyped values per file and field."""

    def build_field_metrics(name: str) -> Column:
        actual_type = F.col(name)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(logs.is_record()).alias("records"),
            F.count(actual_type).alias("present"),
            F.count_if(actual_type == "VOID").alias("null_values"),
            F.count_if(~actual_type.isin("VOID", _FIELD_TYPES[name])).alias("mistyped"),
        )

    usable_count = F.col("present") - F.col("null_values") - F.col("mistyped")
    return (
        parsed.withColumns({name: _member_type(name) for name in FIELD_NAMES})
        .groupBy("source_file")
        .agg(F.array(*map(build_field_metrics, FIELD_NAMES)).alias("fields"))
        .select("source_file", F.inline("fields"))
        .withColumns(
            {
                "present_pct": _percent(F.col("present")),
                "usable_pct": _percent(usable_count),
            }
        )
    )


def compute_feed_coverage(
    parsed: DataFrame, min_volume_ratio: float = 0.25
) -> DataFrame:
    """Report each feed's delivery counts and status for every hour from its first to last file.

    A feed is the directory part of a file's path. An hour is ``missing`` if it has no files,
    ``unusable`` if it has no records, and ``thin`` if its record count is below
    ``min_volume_ratio`` times the feed's median over non-empty hours.
    """
    file_counts = parsed.groupBy("source_file").agg(
        F.count_if(logs.is_record()).alias("records"),
        F.count_if(logs.is_reject()).alias("rejects"),
    )
    hourly_counts = (
        file_counts.groupBy(
            F.regexp_replace("source_file", r"/?[^/]*\z", "").alias("feed"),
            times.parse_file_hour("source_file").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("files"),
            *(F.sum(n).alias(n) for n in ("records", "rejects")),
        )
        .withColumn("hour_start", prevent_filter_pushdown(F.col("hour_start")))
        .filter(F.col("hour_start").isNotNull())
    )
    records = F.col("records")
    median_records = F.median(F.when(records > 0, records)).over(
        Window.partitionBy("feed")
    )
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(records == 0, "unusable")
        .when(records < median_records * min_volume_ratio, "thin")
        .otherwise("ok")
    )
    return series.fill_gaps(
        hourly_counts, ["feed"], "hour_start", times.HOUR
    ).withColumn("status", status)
