"""Strict JSON parsing.

`from_json` is too permissive to distinguish data from an error response: it parses an object as a
one-element array, ignores trailing content and nulls an entire array if one element is invalid.
Parsing to a variant and casting to the declared type avoids these problems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Numbers and whitespace as defined by the JSON grammar (RFC 8259).
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
WHITESPACE_PATTERN = r"[ \t\n\r]*"


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse `text` once per row into a temporary column used by `is_json` and `json_value`.

    Spark's parser stops after the first value, so the text is wrapped in an array with its own hash
    as a sentinel. The hash is parsed as the second element only if the text is not truncated and has
    no trailing content. For duplicate object keys the last value is kept; this function enables the
    required session config as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = concat(lit("["), text, lit(","), col("_seal").cast("string"), lit("]"))
    # Explode a one-element array to prevent downstream filters from re-parsing the text.
    parsed = explode(array(try_parse_json(wrapped)))
    return df.withColumn("_seal", xxhash64(text)).withColumn("_sealed", parsed)


def is_json() -> Column:
    """Check whether the entire text is exactly one JSON value."""
    return expr("try_variant_get(_sealed, '$[1]', 'bigint') <=> _seal")


def json_value(value_type: str, path: str = "") -> Column:
    """Extract the root value or the value at a path such as `.data`; null if it cannot be cast to `value_type`."""
    return when(is_json(), try_variant_get("_sealed", f"$[0]{path}", value_type))


def stringify_json_numbers(text: Column) -> Column:
    """Parse valid JSON to a variant with every numeric literal quoted as a string. Strings are unchanged."""
    return try_parse_json(
        regexp_replace(text, rf'"((?:[^"\\]++|\\.)*+)"|({NUMBER_PATTERN})', '"$1$2"')
    )


def extract_json_number(text: Column) -> Column:
    """Return the numeric literal as a string if the text is exactly one JSON number, otherwise null."""
    return nullif(
        regexp_extract(
            text, rf"\A{WHITESPACE_PATTERN}({NUMBER_PATTERN}){WHITESPACE_PATTERN}\z", 1
        ),
        lit(""),
    )


def number_to_decimal(number_text: Column, decimal_type: str) -> Column:
    """Cast a JSON number to `decimal_type`, rounding half up. Returns null on overflow.

    The magnitude is checked first because a direct cast fails on extreme exponents.
    """
    magnitude = F.abs(number_text.try_cast("double"))
    return when(magnitude < 1e-40, lit(0).cast(decimal_type)).when(
        magnitude < 1e40, number_text.try_cast(decimal_type)
    )
