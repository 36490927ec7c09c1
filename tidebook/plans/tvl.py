"""Build and load the four total value locked (TVL) feeds, which share one fact table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit

from tidebook.functions.amounts import USD_TYPE
from tidebook.functions.names import OVERALL_ADDRESS
from tidebook.operators.keyed import prepare_lookup, settings_array, union_all
from tidebook.plans import labels
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.valuation import (
    CombineMode,
    UnpricedPolicy,
    aggregate_position_amounts,
    join_utxo_amounts_by_key_group,
    native_quotes,
    value_positions,
    weekly_key_group,
    with_run_quotes,
    exclude_debt_units,
)
from tidebook.session import run_concurrently, staged
from tidebook.sources.responses import (
    HOLDERS,
    POOLS,
    PRICES,
    PROTOCOL_TVL,
    UTXOS,
    Source,
    filter_answered,
    extract_pool_addresses,
    vendor_totals,
)
from tidebook.warehouse import Warehouse
from tidebook.warehouse.dimensions import read_protocol_dimension
from tidebook.warehouse.facts import KEY_GROUP, LoadReport, insert_facts
from tidebook.warehouse.history import select_facts
from tidebook.warehouse.retention import expire_protocol_rows
from tidebook.warehouse.schema import FACT_TVL

# Protocol segments: collateralised debt positions, exchanges and lenders.
CDP = "CDP"
DEX = "DEX"
LENDING = "Lending Pool"


def protocols_in(inputs: LoadInputs, segment: str) -> DataFrame:
    protocols = inputs.protocols.filter(col("protocol_segment") == segment)
    return protocols.select("protocol_name", "marker_unit")


def marker_holders(inputs: LoadInputs, segment: str) -> DataFrame:
    """Return a segment's marker token holders per protocol and run. May contain duplicates."""
    holders = inputs.listings.selectExpr("unit AS marker_unit", "fetched_at", "address")
    return holders.join(protocols_in(inputs, segment), "marker_unit")


def possible_holders(inputs: LoadInputs, segment: str) -> DataFrame:
    """Return all addresses on a segment's marker token pages: a superset of `marker_holders`, available earlier."""
    pages = inputs.requests(HOLDERS).withColumnRenamed("request_key", "marker_unit")
    segment_pages = pages.join(
        protocols_in(inputs, segment), "marker_unit", "left_semi"
    )
    return segment_pages.select(explode("payload.address").alias("address"))


def listed_pools(inputs: LoadInputs) -> DataFrame:
    """Return the listed pool addresses per exchange and run. May contain duplicates."""
    pools = extract_pool_addresses(inputs.requests(POOLS)).drop("position")
    return pools.join(protocols_in(inputs, DEX), "protocol_name", "left_semi")


def stored_pools(warehouse: Warehouse, inputs: LoadInputs) -> DataFrame:
    """Return each exchange's stored pool addresses for runs that fetched their UTXOs but have no pool list.

    In those runs, the pool list request failed or was never made. An empty list counts as a successful response.
    """
    exchanges = protocols_in(inputs, DEX).select("protocol_name")
    pool_facts = select_facts(warehouse, FACT_TVL, protocols=exchanges).filter(
        col("address") != OVERALL_ADDRESS
    )
    known_pools = staged(
        pool_facts.select("protocol_id", "address")
        .distinct()
        .join(read_protocol_dimension(warehouse), "protocol_id")
    )
    fetched_addresses = filter_answered(inputs.requests(UTXOS)).selectExpr(
        "request_key AS address", "fetched_at"
    )
    discovery_runs = filter_answered(inputs.requests(POOLS)).selectExpr(
        "request_key AS protocol_name", "fetched_at"
    )
    pools = fetched_addresses.join(
        known_pools.select("protocol_name", "address"), "address"
    )
    return pools.join(
        prepare_lookup(discovery_runs), ["protocol_name", "fetched_at"], "left_anti"
    )


def cdp_tvl(
    inputs: LoadInputs,
    combine: CombineMode = "sum",
    unpriced: UnpricedPolicy = "face",
    price_tokens: bool = False,
) -> DataFrame:
    """Compute the collateral value of each debt asset holder per run.

    Only the native coin is priced by default. Set `price_tokens` to price every unit that has a quote.
    """
    return _on_chain_tvl(inputs, [CDP_FEED], combine, unpriced, price_tokens).drop(
        KEY_GROUP
    )


def dex_pool_tvl(inputs: LoadInputs, unpriced: UnpricedPolicy = "face") -> DataFrame:
    """Value the holdings of every listed DEX pool per run."""
    return _on_chain_tvl(inputs, [DEX_FEED], unpriced=unpriced).drop(KEY_GROUP)


def lending_pool_tvl(
    inputs: LoadInputs, unpriced: UnpricedPolicy = "face"
) -> DataFrame:
    """Value the holdings of every address that holds a lender's receipt token, per run."""
    return _on_chain_tvl(inputs, [LENDING_FEED], unpriced=unpriced).drop(KEY_GROUP)


def overall_tvl(inputs: LoadInputs) -> DataFrame:
    """Return each protocol's vendor-reported total TVL per run, or 0 if the protocol has no vendor slug.

    A failed request produces no row, so a later run can still load that protocol's value for the day.
    """
    requests = inputs.requests(PROTOCOL_TVL)
    protocols = inputs.protocols
    has_slug = expr("coalesce(tvl_slug, '') <> ''")
    reported_totals = (
        vendor_totals(requests)
        .join(
            protocols.filter(has_slug).select("protocol_name", "tvl_slug"), "tvl_slug"
        )
        .withColumn("data_source", lit(labels.TVL_VENDOR))
    )
    manual_totals = (
        requests.groupBy("fetched_at")
        .agg(F.min("response_id").alias("response_id"))
        .select(
            "*",
            inline(settings_array(protocols.filter(~has_slug).select("protocol_name"))),
        )
        .withColumns(
            {"tvl_usd": lit(0).cast(USD_TYPE), "data_source": lit(labels.MANUAL)}
        )
    )
    totals = union_all(reported_totals, manual_totals).withColumn(
        "address", lit(OVERALL_ADDRESS)
    )
    return _to_fact_rows(totals)


@dataclass(frozen=True)
class TvlFeed:
    """A TVL feed definition: its sources, row builder and the protocols its retention policy applies to.

    On-chain feeds have a `segment`, and their `rows` returns the addresses to value per protocol and run.
    """

    sources: tuple[Source, ...]
    rows: Callable[[LoadInputs], DataFrame]
    expires: Callable[[LoadInputs], DataFrame]
    segment: str | None = None
    # Returns every address whose holdings the feed depends on; None if any address may be needed.
    addresses: Callable[[LoadInputs], DataFrame] | None = None


# A CDP protocol with no holders suggests an outage, so retention is not applied to it.
CDP_FEED = TvlFeed(
    (HOLDERS, UTXOS, PRICES),
    partial(marker_holders, segment=CDP),
    expires=partial(marker_holders, segment=CDP),
    segment=CDP,
    addresses=partial(possible_holders, segment=CDP),
)
DEX_FEED = TvlFeed(
    (POOLS, UTXOS, PRICES),
    listed_pools,
    expires=partial(protocols_in, segment=DEX),
    segment=DEX,
    addresses=listed_pools,
)
LENDING_FEED = TvlFeed(
    (HOLDERS, UTXOS, PRICES),
    partial(marker_holders, segment=LENDING),
    expires=partial(protocols_in, segment=LENDING),
    segment=LENDING,
    addresses=partial(possible_holders, segment=LENDING),
)
OVERALL_FEED = TvlFeed((PROTOCOL_TVL,), overall_tvl, lambda inputs: inputs.protocols)
ON_CHAIN_FEEDS = (CDP_FEED, DEX_FEED, LENDING_FEED)
ALL_FEEDS = (*ON_CHAIN_FEEDS, OVERALL_FEED)


def union_feeds(inputs: LoadInputs, feeds: Sequence[TvlFeed] = ALL_FEEDS) -> DataFrame:
    """Union the fact rows of `feeds`, including their `KEY_GROUP`. Protocol-wide totals have no unit."""
    return union_all(*_build_positions_and_totals(inputs, feeds))


def load_tvl(
    inputs: LoadInputs,
    warehouse: Warehouse,
    as_of: datetime,
    retention_days: int = 0,
    feeds: Sequence[TvlFeed] = ALL_FEEDS,
) -> LoadReport:
    """Store the first TVL value of the day for each position and each protocol."""
    sources = _get_feed_sources(feeds)
    finders = [feed.addresses for feed in feeds if UTXOS in feed.sources]
    if finders and all(finders):
        inputs = inputs.prepare_for(
            partial(_find_addresses, inputs, finders), *sources, seed=warehouse
        )
    else:
        inputs.prepare(*sources, seed=warehouse)
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: insert_facts(
            warehouse, FACT_TVL, _build_positions_and_totals(inputs, feeds), "tvl_load"
        ),
        lambda: inputs.report_failures(warehouse, *sources),
    )
    if retention_days > 0:
        protocol_names = union_all(
            *(feed.expires(inputs).select("protocol_name") for feed in feeds)
        )
        policy = protocol_names.distinct().withColumn(
            "retention_days", lit(retention_days)
        )
        expire_protocol_rows(warehouse, warehouse.table(FACT_TVL), as_of, policy)
    return report


def load_stored_pools(
    inputs: LoadInputs, warehouse: Warehouse, as_of: datetime, retention_days: int = 0
) -> LoadReport:
    """Backfill gaps left by failed or skipped pool discovery. Run this after the DEX load."""
    feed = replace(DEX_FEED, rows=partial(stored_pools, warehouse), addresses=None)
    return load_tvl(inputs, warehouse, as_of, retention_days, [feed])


def _build_positions_and_totals(
    inputs: LoadInputs, feeds: Sequence[TvlFeed]
) -> list[DataFrame]:
    """Build on-chain positions and protocol totals separately. Only positions have units, so keys are disjoint."""
    inputs.prepare(*_get_feed_sources(feeds))
    fact_dfs = []
    if on_chain_feeds := [feed for feed in feeds if feed.segment]:
        fact_dfs.append(_on_chain_tvl(inputs, on_chain_feeds))
    if totals := [feed.rows(inputs) for feed in feeds if not feed.segment]:
        fact_dfs.append(
            union_all(*totals).withColumn(
                KEY_GROUP, weekly_key_group("protocol_name", "observed_at")
            )
        )
    return fact_dfs


def _get_feed_sources(feeds: Sequence[TvlFeed]) -> list[Source]:
    return [source for feed in feeds for source in feed.sources]


def _find_addresses(
    inputs: LoadInputs, finders: Sequence[Callable[[LoadInputs], DataFrame]]
) -> DataFrame:
    return union_all(*(finder(inputs).select("address") for finder in finders))


def _on_chain_tvl(
    inputs: LoadInputs,
    feeds: Sequence[TvlFeed],
    combine: CombineMode = "sum",
    unpriced: UnpricedPolicy = "face",
    price_tokens: bool = False,
) -> DataFrame:
    """Value the addresses of all `feeds` in one pass over the holdings, applying each segment's rules."""

    def get_feed_addresses(feed: TvlFeed) -> DataFrame:
        debt_unit = (
            col("marker_unit") if feed.segment == CDP else lit(None).cast("string")
        )
        addresses = feed.rows(inputs).withColumns(
            {"segment": lit(feed.segment), "marker_unit": debt_unit}
        )
        return addresses.select(
            "address", "fetched_at", "segment", "protocol_name", "marker_unit"
        )

    requests = inputs.requests(UTXOS)
    amounts = exclude_debt_units(
        join_utxo_amounts_by_key_group(
            union_all(*map(get_feed_addresses, feeds)), requests
        )
    )
    positions = aggregate_position_amounts(
        amounts, combine, also_by=[KEY_GROUP, "segment"]
    )
    quotes = inputs.quotes.join(
        prepare_lookup(requests.select("fetched_at").distinct()),
        "fetched_at",
        "left_semi",
    )
    quoted_positions = with_run_quotes(positions, quotes, inputs.tokens)
    if not price_tokens:
        quoted_positions = native_quotes(quoted_positions, col("segment") == CDP)
    valued_positions = value_positions(quoted_positions, unpriced).withColumn(
        "data_source", lit(labels.ON_CHAIN)
    )
    return _to_fact_rows(valued_positions, "unit", "priced", KEY_GROUP)


def _to_fact_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "protocol_name",
        "address",
        *extra_cols,
        "tvl_usd",
        "data_source",
        "fetched_at AS observed_at",
        "response_id AS seq",
    )
