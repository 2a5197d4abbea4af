"""Tests for parsing log lines, JSON and file names. Inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.json_values import FIELD_NAMES, Json, parse_json_strict
from footfall.operators import logs
from tests import brute_force, odd_tables
from tests.comparison import assert_rows

FRAGMENTS = [
    *'{}[]",: \t \u3000\x1c\\-+.e0127',
    "null",
    '"page"',
    '"views"',
    "en",
    "\U0001f600",
]
FUZZED_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
SCALARS = st.none() | st.booleans() | st.integers() | st.text(max_size=5)
OBJECTS = st.dictionaries(st.sampled_from(FIELD_NAMES), SCALARS).map(json.dumps)
POSITIONAL = st.tuples(FUZZED_TEXT, FUZZED_TEXT, st.integers(), st.integers()).map(
    lambda parts: " ".join(map(str, parts))
)
LINES = (
    FUZZED_TEXT | OBJECTS | POSITIONAL | st.tuples(OBJECTS, FUZZED_TEXT).map("".join)
)


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "id int, line_text string")


def assert_parsed_like_python(spark, lines):
    parsed_df = logs.parse_lines(make_lines_df(spark, lines)).select(
        "id", "outcome", *FIELD_NAMES
    )
    assert_rows(
        parsed_df, [(i, *brute_force.parse_line(line)) for i, line in enumerate(lines)]
    )


def test_parser_matches_python_reference_on_edge_cases(spark):
    lines = odd_tables.generate_tables(seed=2)["pageview_lines"]
    assert_parsed_like_python(spark, [line for _, _, line in lines])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(LINES, min_size=60, max_size=120))
def test_parser_matches_python_reference_on_fuzzed_lines(spark, lines):
    assert_parsed_like_python(spark, lines)


def test_strict_json_requires_exactly_one_value(spark):
    documents = [
        *odd_tables.MALFORMED_JSON,
        "",
        " ",
        "1,4]",
        " [] ",
        "\ufeff{}",
        '"\t"',
        "[[1],[2]]",
    ]
    parsed_df = parse_json_strict(
        make_lines_df(spark, documents), F.col("line_text"), "value"
    )
    assert_rows(
        parsed_df.select("line_text", F.col("value").isNotNull()),
        [
            (text, brute_force.parse_strict_json(text) is not brute_force.NOT_JSON)
            for text in documents
        ],
    )


def test_strict_and_lenient_integer_parsing(spark):
    expected = [
        ("7", 7, 7),
        ("-9223372036854775808", -(2**63), -(2**63)),
        ("9223372036854775808", None, None),
        ("7.0", None, 7),
        ("2.5", None, 3),
        ("-2.5", None, -3),
        ("1e3", None, 1000),
        ("1e300", None, None),
        ("0.00000001", None, 0),
        ('"+007.49"', None, 7),
        ('"9223372036854775807.5"', None, None),
        ('"1e3"', None, None),
        ('"7."', None, None),
        ('"7\\n"', None, None),
        ("true", None, None),
        ("null", None, None),
        ("[7]", None, None),
    ]
    parsed_df = parse_json_strict(
        make_lines_df(spark, [row[0] for row in expected]), F.col("line_text"), "value"
    )
    value = Json.parsed("value")
    assert_rows(
        parsed_df.select("line_text", value.integer(), value.lenient_integer()),
        expected,
    )


def test_non_string_page_name_preserves_raw_json_text(spark):
    page_names = ["1.0", "1e400", "-0", "1" * 42, "true", '{"b":2.50,"a":["1.0",1E2]}']
    documents = [
        f'{{"x":{{"page":7}},"t":"\\"3","page" : {n},"project":"1.0"}}'
        for n in page_names
    ]
    parsed_df = parse_json_strict(
        make_lines_df(spark, documents), F.col("line_text"), "value"
    )
    fields = Json.parsed("value").fields()
    assert_rows(
        parsed_df.select(fields["page"], fields["project"]),
        [(name, "1.0") for name in page_names],
    )


def test_parse_file_hour_requires_valid_timestamp_suffix(spark):
    expected = [
        ("feed/pageviews-20240229-230000.gz", datetime(2024, 2, 29, 23, tzinfo=UTC)),
        ("20240101-000000.gz", datetime(2024, 1, 1, tzinfo=UTC)),
        ("pageviews-20230229-000000.gz", None),
        ("pageviews-20240101-240000.gz", None),
        ("pageviews-20240101-003000.gz", None),
        ("pageviews-20240101-000000.gz.tmp", None),
        ("", None),
    ]
    file_names_df = make_lines_df(spark, [name for name, _ in expected])
    assert_rows(
        file_names_df.select("line_text", times.parse_file_hour("line_text")), expected
    )
