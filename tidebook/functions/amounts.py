"""Exact arithmetic on token quantities and USD amounts.

Spark reduces the scale of any decimal product or difference whose worst-case precision exceeds
38 digits, regardless of the actual values. These helpers preserve all eight decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    log,
    try_add,
    try_divide,
    try_multiply,
    when,
)

QUANTITY_TYPE = "decimal(20,0)"
PRICE_TYPE = "decimal(20,8)"
USD_TYPE = "decimal(38,8)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"
DECIMAL_SCALE = 8


def parse_quantity(text: Column) -> Column:
    """Parse an on-chain quantity of 1 to 20 ASCII digits. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,20}\z"), text.try_cast(QUANTITY_TYPE))


def to_unscaled_price(price: Column) -> Column:
    """Convert a price to its unscaled integer value, in units of 10^-8 USD."""
    return (price * 10**DECIMAL_SCALE).cast(QUANTITY_TYPE)


def usd_value(quantity: Column, decimals: Column, price: Column) -> Column:
    """Return `quantity / 10^decimals * price`, rounded half up to 8 places, or null on decimal(38,8) overflow.

    Uses integer arithmetic. If the direct product exceeds 38 digits, whole tokens and the
    remaining base units are priced separately.
    """
    unscaled_price = to_unscaled_price(price)
    remainder = quantity % _scale_by_power_of_ten(lit(1), decimals)
    whole_tokens = _scale_by_power_of_ten(quantity - remainder, -decimals)
    split_product = try_add(
        try_multiply(whole_tokens, unscaled_price),
        _scale_by_power_of_ten(try_multiply(remainder, unscaled_price), -decimals),
    )
    return coalesce(
        _scale_by_power_of_ten(
            try_multiply(quantity, unscaled_price), -decimals - DECIMAL_SCALE, USD_TYPE
        ),
        _scale_by_power_of_ten(split_product, lit(-DECIMAL_SCALE), USD_TYPE),
    )


def _scale_by_power_of_ten(
    integer_value: Column, exponent: Column, result_type: str = WHOLE_NUMBER_TYPE
) -> Column:
    """Return `integer_value * 10^exponent`, rounded half up. Scientific notation avoids precision loss."""
    scientific_notation = concat(
        integer_value.cast("string"), lit("e"), exponent.cast("string")
    )
    return scientific_notation.try_cast(result_type)


def approximate_usd(quantity: Column, decimals: Column, price: Column) -> Column:
    """Return `quantity / 10^decimals * price` as a double, for reports that are not persisted."""
    return quantity.cast("double") / F.pow(10.0, decimals) * price.cast("double")


def exact_difference(left: Column, right: Column) -> Column:
    """Return `left - right` for decimal(38,8) amounts. Only amounts of 10^29 or more lose the last decimal place."""
    full_scale_diff = left.try_cast("decimal(37,8)") - right.try_cast("decimal(37,8)")
    return coalesce(full_scale_diff, (left - right).try_cast(USD_TYPE))


def safe_ratio(part: Column, total: Column) -> Column:
    """Return `part / total` as a double, or null if the total is not positive."""
    return when(total > 0, try_divide(part.cast("double"), total.cast("double")))


def safe_percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total`, treating a zero or null total as 1. Return 0 if the total is negative."""
    divisor = when(total != 0, total.cast("double")).otherwise(1.0)
    return coalesce(safe_ratio(part, divisor) * 100, lit(0.0))


def log_return(price: Column, previous_price: Column) -> Column:
    """Return the natural logarithm of `price / previous_price`.

    Unscaled integer prices convert to doubles exactly, so equal ratios produce equal returns.
    """
    return log(
        to_unscaled_price(price).cast("double")
        / to_unscaled_price(previous_price).cast("double")
    )
