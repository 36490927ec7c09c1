from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests.builders import at, day, create_df, collect_sorted_rows, add_row_ids
from tidebook.functions import amounts, dates, names, payloads

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, schema, rows, expression):
    """Evaluate a column expression for each row and return the values in input order."""
    df = create_df(spark, f"id int, {schema}", add_row_ids(rows))
    return [value for _, value in collect_sorted_rows(df.select("id", expression))]


def test_calendar_parts_at_year_boundary(spark):
    dates_df = create_df(spark, "d date", [("2021-01-03",), ("2024-12-30",)])
    assert collect_sorted_rows(
        dates_df.select(dates.time_id("d"), *dates.calendar_parts("d").values())
    ) == [
        (20210103, 2021, 1, 3, 0, "Sunday", "January", 1, 53),
        (20241230, 2024, 12, 30, 1, "Monday", "December", 4, 1),
    ]


@fast_hypothesis_settings
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=30,
        max_size=30,
    )
)
@example([datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 600)])
def test_utc_day_and_iso_timestamp_match_python_datetime(spark, timestamps):
    timestamps = [ts.replace(tzinfo=UTC) for ts in timestamps]
    day_and_text = struct(
        dates.utc_day("t", -7).alias("day"),
        dates.format_iso_timestamp("t").alias("text"),
    )
    assert evaluate(spark, "t timestamp", zip(timestamps), day_and_text) == [
        {"day": ts.date() - timedelta(days=7), "text": ts.isoformat()}
        for ts in timestamps
    ]


def test_as_of_time_is_interpreted_in_utc():
    evening_utc_minus_5 = datetime(2025, 1, 9, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert dates.to_utc_date(evening_utc_minus_5) == day("2025-01-10")
    assert dates.to_utc_date(datetime(2025, 1, 9, 22)) == day("2025-01-09")


def test_trailing_window_ends_on_as_of_date(spark):
    days = zip(["2025-07-03", "2025-07-04", "2025-07-10", "2025-07-11"])
    in_window = dates.in_trailing_days(col("d"), at("2025-07-10 12:00"), 7)
    assert evaluate(spark, "d date", days, in_window) == [False, True, True, False]


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**30 - 1),
            st.integers(0, 18),
            st.integers(1 - 10**20, 10**20 - 1),
        ),
        min_size=40,
        max_size=40,
    )
)
@example(
    [
        (1_234_567, 6, 45_678_912),
        (5, 1, 1),
        (5, 1, -1),
        (4, 1, 1),
        (10**20 - 1, 6, 10**20 - 1),
    ]
)
def test_usd_value_is_exact_or_null_on_overflow(spark, cases):
    rows = [
        (quantity, decimals, Decimal(unscaled_price).scaleb(-8))
        for quantity, decimals, unscaled_price in cases
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        exact = [
            (q * price).scaleb(-d).quantize(Decimal("1e-8")) for q, d, price in rows
        ]
        expected = [value if abs(value) < 10**30 else None for value in exact]
    value = amounts.usd_value(col("q"), col("d"), col("p"))
    assert (
        evaluate(spark, "q decimal(30,0), d int, p decimal(20,8)", rows, value)
        == expected
    )


def test_exact_difference_preserves_eight_decimal_places(spark):
    rows = [("9" * 28 + ".00000003", "0.00000001"), ("9" * 30, "1")]
    difference = amounts.exact_difference(col("a"), col("b"))
    assert evaluate(spark, "a decimal(38,8), b decimal(38,8)", rows, difference) == [
        Decimal("9" * 28 + ".00000002"),
        Decimal("9" * 29 + "8"),
    ]


def test_parse_quantity_requires_one_to_twenty_ascii_digits(spark):
    texts = ["007", "9" * 20, "9" * 21, "", "5\n", " 5", "+5", "1e3", "٣", None]
    parsed = evaluate(spark, "q string", zip(texts), amounts.parse_quantity(col("q")))
    assert parsed == [7, 10**20 - 1] + [None] * 8


def test_safe_percent_handles_nulls_and_non_positive_totals(spark):
    rows = [(1, 4), (10, 0), (10, None), (10, -1), (None, 5)]
    percent = amounts.safe_percent(col("part"), col("total"))
    assert evaluate(spark, "part int, total int", rows, percent) == [
        25,
        1000,
        1000,
        0,
        0,
    ]


def test_is_json_requires_exactly_one_complete_value(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid = ["1", " [1] \n", "null", '"x"', '{"a":1,"a":2}', "1e400", '{"a":{"b":[]}}']
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "[1]]",
        "[1],",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '{"a":1} x',
        '"\t"',
    ]
    texts_df = create_df(spark, "text string", zip([*valid, *invalid, None]))
    parsed_df = payloads.with_parsed_json(texts_df, col("text")).filter(
        payloads.is_json()
    )
    assert collect_sorted_rows(parsed_df, "text") == sorted(zip(valid))


def test_number_to_decimal_handles_extreme_exponents(spark):
    numeric_strings = [
        "1e-999999999",
        "0e50",
        "1e999999999",
        "5e-9",
        "999999999999.999999995",
    ]
    value = payloads.number_to_decimal(col("n"), amounts.PRICE_TYPE)
    assert evaluate(spark, "n string", zip(numeric_strings), value) == [
        0,
        0,
        None,
        Decimal("1e-8"),
        None,
    ]


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("tarnswap", ["TarnSwap"]),
        ("t_r%", ["TarnSwap"]),
        ("a_b", ["A_B", "AxB", "a\\b"]),
        ("a\\_b", ["A_B"]),
        ("a\\\\b", ["a\\b"]),
        ("a\\xb", ["AxB"]),
        ("%\\", []),
        ("ürv 1\\%", ["ÜRV 1%"]),
        ("tarn", []),
        ("tarn\\", []),
    ],
)
def test_name_matches_case_insensitive_like_patterns(spark, pattern, matches):
    df = create_df(
        spark,
        "name string",
        zip(["TarnSwap", "A_B", "AxB", "a\\b", "ÜRV 1%", "Ürv 12"]),
    )
    assert collect_sorted_rows(
        df.filter(names.name_matches(col("name"), pattern))
    ) == list(zip(matches))


def test_classifies_units_as_native_token_or_invalid(spark):
    units = [
        "lovelace",
        "ab" * 28,
        "ab" * 60,
        "ab" * 61,
        "ab" * 28 + "c",
        "AB" * 28,
        "ab" * 28 + "\n",
    ]
    unit_types = evaluate(
        spark, "unit string", zip(units), names.classify_unit(col("unit"))
    )
    assert unit_types == ["native", "token", "token"] + ["invalid"] * 4
