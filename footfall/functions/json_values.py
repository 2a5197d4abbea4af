"""Strict JSON parsing and typed field access, built on Spark's variant type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from footfall.functions.columns import prevent_filter_pushdown

PAGEVIEW_SCHEMA = StructType(
    [
        StructField("project", StringType()),
        StructField("page", StringType()),
        StructField("views", LongType()),
        StructField("bytes", LongType()),
    ]
)
FIELD_NAMES = tuple(PAGEVIEW_SCHEMA.names)

_PARSED, _SOURCE = "$[0]", "$[2][0]"
# Variants normalize numbers and sort object keys, so a text field that holds a number, array or
# object must be read from the raw JSON.
_NON_STRING_NAME_PATTERN = r'"(?:project|page|title)"\s*+:\s*+[-0-9\[{]'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'
_NUMBER_MARKER = "number-b7e151628aed2a6a:"


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON value inside a variant column. Access fields by key, as in ``value["page"]``."""

    variant: Column
    path: str = "$"

    @classmethod
    def parsed(cls, col_name: str) -> Json:
        """Wrap the parsed value in a column added by :func:`parse_json_strict`."""
        return cls(F.col(col_name), _PARSED)

    def __getitem__(self, key: str) -> Json:
        return Json(self.variant, f"{self.path}.{key}")

    def _as(self, data_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, data_type)

    def value(self) -> Column:
        """Return the value as a variant. JSON null is preserved; a missing value is SQL null."""
        return self._as("variant")

    def type_name(self) -> Column:
        """Return the value's Spark type name, such as ``STRING``, ``BIGINT`` or ``VOID``."""
        return F.schema_of_variant(self.value())

    def kind(self) -> Column:
        """Return the JSON type name: "object", "array", "string", "number", "boolean" or "null"."""
        prefix = self.type_name().substr(1, 2)
        json_types = {
            "OB": "object",
            "AR": "array",
            "ST": "string",
            "BO": "boolean",
            "VO": "null",
        }
        return F.when(self.value().isNotNull(), _lookup_json_type(prefix, json_types))

    def text(self) -> Column:
        """Return a string's content, or the JSON text of any other non-null value.

        Numbers keep their original formatting if :func:`parse_json_strict` retained the raw JSON.
        """
        if not self.path.startswith(f"{_PARSED}."):
            return self._as("string")
        raw_json = F.try_variant_get(self.variant, _SOURCE, "string")
        marked_json = F.regexp_replace(
            raw_json, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
        )
        marked_field = F.get_json_object(
            marked_json, f"${self.path.removeprefix(_PARSED)}"
        )
        original_text = F.regexp_replace(
            marked_field, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1"
        )
        return F.coalesce(original_text, self._as("string"))

    def integer(self) -> Column:
        """Extract a 64-bit JSON integer. ``"7"``, ``2.5`` and ``true`` return null."""
        return F.when(self.type_name() == "BIGINT", self._as("bigint"))

    def lenient_integer(self) -> Column:
        """Round a number or plain decimal string to the nearest integer, ties away from zero."""
        text = self._as("string")
        is_numeric = text.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z") | (
            self.type_name() == "DOUBLE"
        )
        return F.when(is_numeric, text.try_cast("decimal(38,0)").try_cast("bigint"))

    def members(self) -> Column:
        """Return an object's top-level fields as a map, or null for any other value."""
        return self._as("map<string,variant>")

    def member_count(self) -> Column:
        """Count an object's top-level fields, including those with null values."""
        return F.array_size(F.map_keys(self.members()))

    def fields(self, schema: StructType = PAGEVIEW_SCHEMA) -> dict[str, Column]:
        """Extract the schema's fields, keyed by name. A mistyped integer nulls only that field."""
        extractors = {StringType(): Json.text, LongType(): Json.integer}
        return {
            field.name: extractors[field.dataType](self[field.name]) for field in schema
        }


def parse_json_strict(df: DataFrame, json_text: Column, output_col: str) -> DataFrame:
    """Add a column for :meth:`Json.parsed` that is null unless the text is exactly one JSON value.

    Spark's parser ignores anything after the first value, so it accepts ``"" Title 1 0`` as a
    string. To detect trailing content, the text is parsed as the first element of an array, with
    its hash as the second: the hash ends up at index 1 only if the text is exactly one value. In
    the rare case that project, page or title is not a string, the raw JSON is retained at index 2.
    """
    value = F.col(output_col)
    checksum = F.col("_seal")
    raw_json = F.when(
        value.rlike(_NON_STRING_NAME_PATTERN), F.to_json(F.array(value))
    ).otherwise("0")
    comma = F.lit(",")
    wrapped_json = F.concat(
        F.lit("["), value, comma, checksum.cast("string"), comma, raw_json, F.lit("]")
    )
    is_valid = F.try_variant_get(value, "$[1]", "bigint") == checksum
    return (
        df.withColumn(output_col, json_text)
        .withColumn("_seal", F.xxhash64(value))
        .withColumn(output_col, F.try_parse_json(wrapped_json))
        .withColumn(output_col, prevent_filter_pushdown(F.when(is_valid, value)))
        .drop("_seal")
    )


def infer_json_type(json_text: Column) -> Column:
    """Infer :meth:`Json.kind` from the first character of text known to be valid JSON."""
    first_char = F.btrim(json_text, F.lit(" \t\r\n")).substr(1, 1)
    json_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return _lookup_json_type(first_char, json_types)


def _lookup_json_type(prefix: Column, json_types: dict[str, str]) -> Column:
    type_map = F.create_map(
        *(F.lit(item) for entry in json_types.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(type_map, prefix), F.lit("number"))
