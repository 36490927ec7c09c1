"""Protocol name matching and on-chain asset id parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, substr, substring, when

# Base unit, symbol and decimal places of the native coin.
NATIVE_UNIT = "lovelace"
NATIVE_SYMBOL = "ADA"
NATIVE_DECIMALS = 6

# Any other unit is a policy id of 56 hex digits followed by a hex name of up to 32 bytes.
POLICY_ID_LENGTH = 56
TOKEN_UNIT_PATTERN = r"\A(?:[0-9a-f]{2}){28,60}\z"

# Sentinel address for a vendor's protocol-level total.
OVERALL_ADDRESS = "Overall"


def classify_unit(unit: Column) -> Column:
    """Classify a unit as 'native', 'token' or 'invalid'."""
    return (
        when(unit == NATIVE_UNIT, "native")
        .when(unit.rlike(TOKEN_UNIT_PATTERN), "token")
        .otherwise("invalid")
    )


def policy_id(unit: Column) -> Column:
    return substring(unit, 1, POLICY_ID_LENGTH)


def name_hex(unit: Column) -> Column:
    return substr(unit, lit(POLICY_ID_LENGTH + 1))


def is_overall(address: Column) -> Column:
    """Check whether a TVL row is a protocol-level total. Returns false for a null address."""
    return address.eqNullSafe(OVERALL_ADDRESS)


def name_matches(name: Column, pattern: str) -> Column:
    """Match the full name against a case-insensitive LIKE pattern (`%` for any text, `_` for one character).

    A backslash escapes the next character. A pattern ending in an unescaped backslash matches nothing.
    """
    if (len(pattern) - len(pattern.rstrip("\\"))) % 2:
        return lit(False)
    # Spark accepts a backslash only before a wildcard or another backslash.
    return name.ilike(re.sub(r"(\\[%_\\])|\\", lambda match: match[1] or "", pattern))


def name_equals(name: Column, expected: str) -> Column:
    """Check case-insensitive equality, without wildcards or trimming."""
    return lower(name) == lower(lit(expected))
