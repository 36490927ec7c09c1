"""Schemas, keys and partitioning of every warehouse table.

Facts carry `observed_at` and `seq`, the timestamp and id of their source row.
Together these define the total order used for first-wins and last-wins deduplication.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from tidebook.functions.amounts import USD_TYPE, PRICE_TYPE


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Columns are non-nullable unless listed in `optional`.

    The first partition column is a numeric period, which is the unit in which data is read,
    overwritten and expired.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def typed(self, input_columns: Collection[str]) -> list[str]:
        """Return SQL expressions that cast `input_columns` to the schema. Missing optional columns become null."""
        defaults = dict.fromkeys(set(self.optional) - set(input_columns), "NULL")
        return [
            f"CAST({defaults.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        ]


DAY_PARTITION_COLUMNS = ("time_id",)
MONTH_PARTITION_COLUMNS = ("month_id",)
_PROVENANCE_SCHEMA = {
    "data_source": "string",
    "observed_at": "timestamp",
    "seq": "bigint",
}

DIM_DATE = TableSpec(
    "dim_date",
    {
        "time_id": "int",
        "date": "date",
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "day_of_week": "smallint",
        "day_name": "string",
        "month_name": "string",
        "quarter": "smallint",
        "week_of_year": "smallint",
    },
    key=("date",),
)

DIM_PROTOCOL = TableSpec(
    "dim_protocol",
    {
        "protocol_id": "bigint",
        "protocol_name": "string",
        "protocol_segment": "string",
        "chain": "string",
    },
    key=("protocol_name",),
    optional=("protocol_segment", "chain"),
)

# The fingerprint holds the hex name, so an asset's unit is its policy id concatenated with its fingerprint.
# Only configured tokens have decimals, and may have a feed and a peg.
DIM_ASSET = TableSpec(
    "dim_asset",
    {
        "asset_id": "bigint",
        "asset_symbol": "string",
        "asset_name": "string",
        "asset_policy_id": "string",
        "asset_fingerprint": "string",
        "decimals": "int",
        "feed_id": "string",
        "peg_usd": PRICE_TYPE,
    },
    key=("asset_symbol",),
    optional=(
        "asset_name",
        "asset_policy_id",
        "asset_fingerprint",
        "decimals",
        "feed_id",
        "peg_usd",
    ),
)

# Maps a unit to its canonical symbol, for tokens configured in an existing warehouse. Ids then no longer follow
# the configuration order, so they cannot break ties between two symbols for the same unit.
UNIT_ALIASES = TableSpec(
    "unit_aliases", {"unit": "string", "asset_symbol": "string"}, key=("unit",)
)

RAW_PRICES = TableSpec(
    "raw_prices",
    {
        "feed_id": "string",
        "price_usd": PRICE_TYPE,
        "observed_at": "timestamp",
        "seq": "bigint",
        "time_id": "int",
    },
    key=("feed_id", "observed_at", "seq"),
    partition_by=DAY_PARTITION_COLUMNS,
)

FACT_TVL = TableSpec(
    "fact_tvl",
    {
        "protocol_id": "bigint",
        "asset_id": "bigint",
        "time_id": "int",
        "address": "string",
        "tvl_usd": USD_TYPE,
        "priced": "boolean",
        **_PROVENANCE_SCHEMA,
    },
    key=("protocol_id", "asset_id", "time_id", "address"),
    optional=("asset_id", "address", "priced", "data_source"),
    partition_by=DAY_PARTITION_COLUMNS,
)

FACT_PRICE = TableSpec(
    "fact_price",
    {
        "asset_id": "bigint",
        "time_id": "int",
        "price_usd": PRICE_TYPE,
        **_PROVENANCE_SCHEMA,
    },
    key=("asset_id", "time_id"),
    optional=("data_source",),
    partition_by=DAY_PARTITION_COLUMNS,
)

FACT_APY = TableSpec(
    "fact_apy",
    {
        "protocol_id": "bigint",
        "asset_id": "bigint",
        "time_id": "int",
        "pool_name": "string",
        "apy_value": "decimal(10,8)",
        **_PROVENANCE_SCHEMA,
    },
    key=("protocol_id", "asset_id", "time_id", "pool_name"),
    optional=("asset_id", "pool_name", "data_source"),
    partition_by=DAY_PARTITION_COLUMNS,
)

FACT_WALLET = TableSpec(
    "fact_wallet",
    {
        "protocol_id": "bigint",
        "asset_id": "bigint",
        "time_id": "int",
        "wallet_address": "string",
        "balance_usd": PRICE_TYPE,
        **_PROVENANCE_SCHEMA,
    },
    key=("protocol_id", "asset_id", "time_id", "wallet_address"),
    optional=("data_source",),
    partition_by=DAY_PARTITION_COLUMNS,
)

FACT_RISK = TableSpec(
    "fact_risk",
    {
        "protocol_id": "bigint",
        "time_id": "int",
        "metric_name": "string",
        "metric_value": PRICE_TYPE,
        **_PROVENANCE_SCHEMA,
    },
    key=("protocol_id", "time_id", "metric_name"),
    optional=("data_source",),
    partition_by=DAY_PARTITION_COLUMNS,
)

# `source_group` is the source's name, or 'other' for a source that has no decoder.
LANDING = TableSpec(
    "landing",
    {
        "response_id": "bigint",
        "source_name": "string",
        "request_key": "string",
        "page": "int",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
        "time_id": "int",
        "source_group": "string",
    },
    key=("response_id",),
    optional=("body",),
    partition_by=("time_id", "source_group"),
)

# Rows rejected by a job, each serialized in full as JSON with all its violations.
# A record may be an entire error page, so the key uses only its hash.
QUARANTINE = TableSpec(
    "quarantine",
    {
        "job": "string",
        "record_sha256": "string",
        "record": "string",
        "violations": "array<struct<column_name: string, violation: string>>",
        "month_id": "int",
    },
    key=("job", "record_sha256"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

FAILED_REQUESTS = TableSpec(
    "failed_requests",
    {
        "source_name": "string",
        "request_key": "string",
        "fetched_at": "timestamp",
        "page": "int",
        "response_id": "bigint",
        "status": "int",
        "month_id": "int",
    },
    key=("source_name", "request_key", "fetched_at", "page"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

MISSING_QUOTES = TableSpec(
    "missing_quotes",
    {
        "fetched_at": "timestamp",
        "asset_symbol": "string",
        "feed_id": "string",
        "reason": "string",
        "month_id": "int",
    },
    key=("fetched_at", "asset_symbol"),
    partition_by=MONTH_PARTITION_COLUMNS,
)

FACTS = (FACT_TVL, FACT_PRICE, FACT_APY, FACT_WALLET, FACT_RISK)
STAR_SCHEMA = (DIM_DATE, DIM_PROTOCOL, DIM_ASSET, RAW_PRICES, *FACTS)
TABLES = {
    spec.name: spec
    for spec in (*STAR_SCHEMA, LANDING, QUARANTINE, FAILED_REQUESTS, MISSING_QUOTES)
}

# Key columns that identify a fact in datasets spanning multiple fact tables.
COMMON_FACT_KEY = {
    "table_name": "string",
    "protocol_id": "bigint",
    "asset_id": "bigint",
    "time_id": "int",
    "label": "string",
}
_LABEL_AND_VALUE_COLUMNS = {
    RAW_PRICES.name: ("feed_id", "price_usd"),
    FACT_TVL.name: ("address", "tvl_usd"),
    FACT_PRICE.name: ("NULL", "price_usd"),
    FACT_APY.name: ("pool_name", "apy_value"),
    FACT_WALLET.name: ("wallet_address", "balance_usd"),
    FACT_RISK.name: ("metric_name", "metric_value"),
}


def to_common_fact_exprs(spec: TableSpec) -> list[str]:
    """Return SQL expressions that map a fact or tick to `COMMON_FACT_KEY` and `value`. Missing columns become null."""
    label_col, value_col = _LABEL_AND_VALUE_COLUMNS[spec.name]
    sources = {name: name for name in spec.columns} | {
        "table_name": f"'{spec.name}'",
        "label": label_col,
        "value": value_col,
    }
    dtypes = COMMON_FACT_KEY | {"value": USD_TYPE}
    return [
        f"CAST({sources.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    ]


def from_common_fact_exprs(spec: TableSpec) -> list[str]:
    """Return SQL expressions that invert `to_common_fact_exprs`. Rows must also have the table's other columns."""
    label_col, value_col = _LABEL_AND_VALUE_COLUMNS[spec.name]
    sources = {label_col: "label", value_col: "value"}
    return [
        f"CAST({sources.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in spec.columns.items()
    ]
