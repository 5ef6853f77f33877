"""Strict JSON parsing and field extraction.

Variants preserve distinctions that `from_json` loses: a missing key vs. null, `8` vs. `"8"`, `8` vs. `8.0`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per process so that it cannot collide with document content.
_SENTINEL = uuid.uuid4().hex

# Matches valid text, one escape sequence at a time, up to and including the next unpaired surrogate escape.
_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_HIGH}{_LOW}|(?!{_HIGH}|{_LOW})\\.)*+)(?:{_HIGH}|{_LOW})"
)

# Matches a number that may not round-trip through a variant, such as 8.0, -0, 1e999 or a 40-digit number.
_LOSSY_NUMBER = r"[:,\[]\s*+(?=[\d.eE+-]++\s*+[,}\]])(?:-0|-?\d++\.\d*0(?!\d)|-?\d[\d.]*+[eE]|-?[\d.]{19})"
# Matches text up to and including the next number outside a string literal.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default, any duplicate key makes a document unparseable.

    Spark only exposes this as a session-level setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column) -> Column:
    """Parse JSON text into a variant for `get_json_array`.

    Spark's parser stops after the first value and ignores whatever follows it. Wrapping the text in
    an array, with a sentinel as the second element, makes trailing content detectable.

    Unpaired surrogates have no UTF-8 encoding and are replaced with U+FFFD, so ids that differ only in
    an unpaired surrogate map to the same station.
    """
    # Keys that differ only in unpaired surrogates parse successfully, but later fail the whole Spark task.
    replaced = regexp_replace(
        text, _UP_TO_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    sanitized = when(text.rlike(r"\\u[dD]"), replaced).otherwise(text)
    return try_parse_json(concat(lit("["), sanitized, lit(f',"{_SENTINEL}"]')))


def get_json_array(document: Column, path: str) -> Column:
    """Return the array at a dot-separated `path`, or null if there is none or the JSON is malformed."""
    is_fully_parsed = try_variant_get(document, "$[1]", "string") == _SENTINEL
    return when(
        is_fully_parsed, try_variant_get(document, f"$[0].{path}", "array<variant>")
    )


def get_verbatim_json_array(text: Column, path: str) -> Column:
    """Return the array at `path` with each number's original text preserved, for use with `to_verbatim_json`.

    Only documents containing numbers that may not round-trip are reparsed; all others return null.
    """
    quoted = regexp_replace(text, _UP_TO_NUMBER, f'$1"{_SENTINEL}$2"')
    return when(
        text.rlike(_LOSSY_NUMBER),
        try_variant_get(parse_json_document(quoted), f"$[0].{path}", "array<variant>"),
    )


def to_verbatim_json(value: Column) -> Column:
    """Serialize an element from `get_json_array` or `get_verbatim_json_array` to JSON text."""
    return regexp_replace(to_json(value), f'"{_SENTINEL}([^"]*)"', "$1")


def get_json_type(value: Column) -> Column:
    """Return a variant's type name, for `is_json_null` and `matches_sql_type`. Returns null for a missing key."""
    return substring_index(schema_of_variant(value), "(", 1)


def is_json_null(json_type: Column) -> Column:
    return json_type == "VOID"


def matches_sql_type(json_type: Column, sql_type: str) -> Column:
    """Check whether `json_type` can be read as `sql_type` (`string`, `bigint` or `double`) without coercion."""
    compatible_types = {
        "string": ["STRING"],
        "bigint": ["BIGINT"],
        "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    }
    return json_type.isin(compatible_types[sql_type])
