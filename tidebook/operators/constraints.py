"""Row-level validation of the not-null, length and range constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Constraints:
    """Constraints a row must satisfy to be stored. All string columns also have a maximum length.

    `required` lists the non-nullable columns. `ranges` maps a column to the decimal type it must fit.
    `references` maps a foreign key to its lookup result column, which may be null only if the key is null.
    """

    required: tuple[str, ...] = ()
    ranges: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)


def with_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add `violations`, an array of (column_name, violation) structs that is empty for valid rows."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Check the byte length first: it takes constant time, whereas counting characters scans the string.
    too_long_template = (
        f"octet_length({{0}}) > {MAX_TEXT_LENGTH} AND length({{0}}) > {MAX_TEXT_LENGTH}"
    )
    rules = [
        *((name, "missing", f"{name} IS NULL") for name in constraints.required),
        *(
            (name, "too_long", too_long_template.format(name))
            for name in string_columns
        ),
        *(
            (
                name,
                "out_of_range",
                f"{name} IS NOT NULL AND try_cast({name} AS {dtype}) IS NULL",
            )
            for name, dtype in constraints.ranges.items()
        ),
        *(
            (name, "unknown", f"{name} IS NOT NULL AND {lookup_column} IS NULL")
            for name, lookup_column in constraints.references.items()
        ),
    ]
    violations_sql = ", ".join(
        f"if({condition}, array(struct('{name}' AS column_name, '{rule}' AS violation)), array())"
        for name, rule, condition in rules
    )
    has_violation = " OR ".join(f"({condition})" for *_, condition in rules)
    return df.withColumn(
        "violations", expr(f"if({has_violation}, concat({violations_sql}), array())")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the `violations` column."""
    return validated_df.filter("size(violations) = 0").drop("violations")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, keeping the `violations` column."""
    return validated_df.filter("size(violations) > 0")
