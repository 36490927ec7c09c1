"""Decode captured API responses.

The collectors only land raw responses; all parsing happens here.

* A *run* is the set of responses with the same `fetched_at`.
* A *request* is identified by source, request key and run, plus the page for paginated sources.
  Retries and redeliveries produce multiple responses per request.
* A response is *valid* if its status is 200 and its entire body is JSON matching its source's schema.
* A request is *answered* by its valid response with the lowest id. Without one it has *failed*.

Bodies are decoded in the task that reads them, so only the declared fields are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    map_zip_with,
    min_by,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from tidebook.functions.amounts import USD_TYPE, PRICE_TYPE, parse_quantity
from tidebook.functions.payloads import (
    extract_json_number,
    json_value,
    number_to_decimal,
    stringify_json_numbers,
    with_parsed_json,
)
from tidebook.operators.keyed import (
    first_per_key,
    prepare_lookup,
    with_bloom_filter_flag,
)
from tidebook.session import staged

HTTP_OK = 200
QUOTE_CURRENCY = "usd"


@dataclass(frozen=True)
class Source:
    """An API source and the schema used to parse the JSON value at `path` in its responses.

    A field with the wrong JSON type is parsed as null without affecting other fields.
    """

    name: str
    body_type: str | None
    path: str = ""
    paged: bool = False


# String fields are declared as binary because only JSON strings cast to it; unquoted numbers are invalid.
PRICES = Source("prices", "map<string, struct<usd: variant>>")
HOLDERS = Source(
    "holders", "array<struct<address: binary, quantity: binary>>", paged=True
)
UTXOS = Source(
    "utxos",
    "array<struct<amount: array<struct<unit: binary, quantity: binary>>>>",
    paged=True,
)
POOLS = Source("pools", "array<struct<poolAddress: binary>>", path=".data")
PROTOCOL_TVL = Source("protocol_tvl", body_type=None)
SOURCES = (PRICES, HOLDERS, UTXOS, POOLS, PROTOCOL_TVL)


def payload(source: Source) -> Column:
    """Return the decoded `body`, or null if it does not match the source's schema. Requires `with_parsed_json`."""
    value = _parse_body(source)
    if source is PRICES:
        return _extract_raw_prices(value)
    return (
        value.cast(source.body_type.replace("binary", "string"))
        if source.body_type
        else value
    )


def _parse_body(source: Source) -> Column:
    return (
        json_value(source.body_type, source.path)
        if source.body_type
        else extract_json_number(col("body"))
    )


def _extract_raw_prices(entries: Column) -> Column:
    """Return the original text of each feed's `usd` field, or null if it is not a number.

    The parser converts scientific notation to a double, so the body is parsed again to preserve the exact digits.
    """
    raw_entries = try_variant_get(
        stringify_json_numbers(col("body")), "$", "map<string, struct<usd: string>>"
    )

    def get_raw_price(_feed: Column, entry: Column, raw_entry: Column) -> Column:
        return when(
            schema_of_variant(entry["usd"]).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            raw_entry["usd"],
        )

    return map_zip_with(entries, raw_entries, get_raw_price)


def decode_requests(
    responses: DataFrame,
    source: Source,
    wanted: DataFrame | None = None,
    also: Sequence[Source] = (),
) -> DataFrame:
    """Return one row per request to a source, with its first valid response's `response_id`, `status` and `payload`.

    A failed request has a null payload and the id and status of its first response.

    For array-typed sources, `wanted` lists the `request_key` values to decode. Other bodies are only validated and
    may yield an empty array. This avoids decoding and shuffling them while still detecting failures.

    Sources in `also` share the same scan. Each then gets its own payload column; see `select_source_requests`.
    """
    sources = (source, *also)
    return _deduplicate_responses(
        _decode_payloads(_filter_by_sources(responses, sources), sources, wanted),
        sources,
    )


def decode_in_bulk(
    responses: DataFrame,
    source: Source,
    wanted: DataFrame | None = None,
    also: Sequence[Source] = (),
    duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Decode large inputs like `decode_requests`, shuffling only the requests that may have multiple responses.

    Pass `duplicates_df` to reuse the result of `find_duplicate_requests`. All other responses skip deduplication.
    Bodies are read once, and the result is staged with `stage_requests`.
    """
    sources = (source, *also)
    duplicates_df = (
        find_duplicate_requests(responses, sources)
        if duplicates_df is None
        else duplicates_df
    )
    flagged_df = with_bloom_filter_flag(
        _with_request_hash(responses, sources), duplicates_df, "request", "may_repeat"
    )
    # Clustering rows by request key improves compression in the staged files and in later shuffles.
    decoded_df = _decode_payloads(flagged_df, sources, wanted, "may_repeat").withColumn(
        "_place", xxhash64("request_key")
    )
    decoded_df = stage_requests(
        decoded_df.sortWithinPartitions("_place").drop("_place"), sources, "may_repeat"
    )
    deduped_df = stage_requests(
        _deduplicate_responses(decoded_df.filter("may_repeat"), sources), sources
    )
    return (
        decoded_df.filter("NOT may_repeat").unionByName(deduped_df).drop("may_repeat")
    )


def find_duplicate_requests(
    responses: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Return the `request` hash of each request to `sources` with multiple responses, without reading bodies."""
    return (
        _with_request_hash(responses, sources)
        .groupBy("request")
        .count()
        .filter("count > 1")
        .select("request")
    )


def stage_requests(
    decoded_df: DataFrame, sources: Sequence[Source], *partition_by: str
) -> DataFrame:
    """Stage decoded rows partitioned by source and `has_failed`, so that reads can prune on either."""
    flagged_df = decoded_df.withColumn("has_failed", _is_payload_missing(sources))
    return staged(flagged_df, ["source_name", "has_failed", *partition_by])


def select_source_requests(
    decoded_df: DataFrame, source: Source, sources: Sequence[Source]
) -> DataFrame:
    """Select one source's rows and `payload` from the result of decoding `sources` together."""
    payload_columns = _payload_columns(sources)
    source_df = decoded_df.filter(col("source_name") == source.name).withColumnRenamed(
        payload_columns.pop(source), "payload"
    )
    return source_df.drop(*payload_columns.values())


def _filter_by_sources(responses: DataFrame, sources: Sequence[Source]) -> DataFrame:
    def matches_source(source: Source) -> Column:
        name_matches = col("source_name") == source.name
        return (
            name_matches & (col("request_key") == QUOTE_CURRENCY)
            if source is PRICES
            else name_matches
        )

    return responses.filter(reduce(or_, map(matches_source, sources)))


def _request_key_columns(sources: Sequence[Source]) -> list[Column | str]:
    if len(sources) > 1:
        return ["request_key", "fetched_at", "source_name", request_page_number()]
    return ["request_key", "fetched_at", *(["page"] if sources[0].paged else [])]


def _with_request_hash(responses: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Filter to `sources` and add a `request` hash that does not depend on which sources are selected."""
    return _filter_by_sources(responses, sources).withColumn(
        "request", xxhash64(*_request_key_columns(SOURCES))
    )


def _payload_columns(sources: Sequence[Source]) -> dict[Source, str]:
    return {
        source: f"{source.name}_payload" if len(sources) > 1 else "payload"
        for source in sources
    }


def _is_payload_missing(sources: Sequence[Source]) -> Column:
    return reduce(and_, map(isnull, _payload_columns(sources).values()))


def _deduplicate_responses(
    decoded_df: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    return first_per_key(
        decoded_df,
        _request_key_columns(sources),
        [_is_payload_missing(sources), "response_id"],
    )


def _decode_payloads(
    rows: DataFrame,
    sources: Sequence[Source],
    wanted: DataFrame | None,
    *extra_columns: str,
) -> DataFrame:
    def build_payload_expr(source: Source) -> Column:
        value = payload(source)
        is_ok = col("status") == HTTP_OK
        if wanted is not None:
            is_array = _parse_body(
                replace(source, body_type="array<boolean>")
            ).isNotNull()
            value = when(col("is_wanted"), value).when(is_array, array())
        return when(
            (col("source_name") == source.name) & is_ok if len(sources) > 1 else is_ok,
            value,
        )

    if wanted is not None:
        rows = with_bloom_filter_flag(rows, wanted, "request_key", "is_wanted")
    if any(source.body_type is not None for source in sources):
        rows = with_parsed_json(rows, col("body"))
    payloads = [
        build_payload_expr(source).alias(name)
        for source, name in _payload_columns(sources).items()
    ]
    return rows.select(
        "source_name",
        "request_key",
        "fetched_at",
        "page",
        "response_id",
        "status",
        *payloads,
        *extra_columns,
    )


def filter_answered(requests: DataFrame) -> DataFrame:
    return requests.filter("payload IS NOT NULL")


def failed(requests: DataFrame) -> DataFrame:
    return requests.filter("payload IS NULL").drop("payload")


def matches_source_schema() -> Column:
    """Return whether `body` matches the schema for its `source_name`. Requires `with_parsed_json`."""
    source_name = col("source_name")
    schema_checks = (
        when(source_name == source.name, _parse_body(source).isNotNull())
        for source in SOURCES
    )
    return coalesce(*schema_checks, lit(False))


def request_page_number() -> Column:
    """Return the page number for paginated sources, and 0 otherwise."""
    is_paged = col("source_name").isin(
        [source.name for source in SOURCES if source.paged]
    )
    return when(is_paged, col("page")).otherwise(0)


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the first response of each failed request, across all sources and currencies, in a single scan."""
    supported_df = responses.filter(
        col("source_name").isin([source.name for source in SOURCES])
    )
    is_valid = (col("status") == HTTP_OK) & matches_source_schema()
    checked_df = with_parsed_json(supported_df, col("body")).select(
        "source_name",
        "request_key",
        "fetched_at",
        "page",
        "response_id",
        "status",
        is_valid.alias("is_good"),
    )
    key_columns = ["source_name", "request_key", "fetched_at", request_page_number()]
    deduped_df = first_per_key(
        checked_df, key_columns, [desc("is_good"), "response_id"]
    )
    return deduped_df.filter("NOT is_good").drop("is_good")


def parse_quoted_price(entry: Column) -> Column:
    """Parse a feed entry as a USD price. Return null unless it is a number that fits `PRICE_TYPE`."""
    return number_to_decimal(entry, PRICE_TYPE)


def extract_price_quotes(price_requests: DataFrame) -> DataFrame:
    """Return one row per run and quoted feed. Invalid entries are dropped individually; zero is a valid quote."""
    entries = price_requests.selectExpr(
        "fetched_at", "response_id", "explode(payload) AS (feed_id, entry)"
    )
    return entries.select(
        "feed_id",
        "fetched_at",
        parse_quoted_price(col("entry")).alias("price_usd"),
        "response_id",
    ).filter("price_usd IS NOT NULL")


def vendor_totals(tvl_requests: DataFrame) -> DataFrame:
    """Return the vendor-reported TVL per run and slug, dropping values that are missing or do not fit `USD_TYPE`."""
    return tvl_requests.select(
        col("request_key").alias("tvl_slug"),
        "fetched_at",
        number_to_decimal(col("payload"), USD_TYPE).alias("tvl_usd"),
        "response_id",
    ).filter("tvl_usd IS NOT NULL")


def extract_pool_addresses(pool_requests: DataFrame) -> DataFrame:
    """Explode each payload into pool addresses with their 1-based positions. Duplicates are kept."""
    return pool_requests.selectExpr(
        "request_key AS protocol_name",
        "fetched_at",
        "posexplode(array_compact(payload.poolAddress)) AS (position, address)",
    ).withColumn("position", col("position") + 1)


def extract_utxo_amounts(utxo_requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per valid amount of each UTXO, with the 1-based positions of the UTXO and the amount."""
    page_columns = ["fetched_at", "page", *extra_columns]
    utxos_df = utxo_requests.selectExpr(
        "request_key AS address",
        *page_columns,
        "posexplode(payload.amount) AS (utxo_index, amounts)",
    )
    amounts_df = utxos_df.selectExpr(
        "address",
        *page_columns,
        "utxo_index",
        "posexplode(amounts) AS (amount_index, amount)",
    )
    return amounts_df.select(
        "address",
        *page_columns,
        expr("utxo_index + 1 AS utxo_position"),
        expr("amount_index + 1 AS amount_position"),
        "amount.unit",
        parse_quantity(col("amount.quantity")).alias("quantity"),
    ).filter("unit IS NOT NULL AND quantity IS NOT NULL")


def find_listing_stop_pages(holder_requests: DataFrame) -> DataFrame:
    """Return the first missing, failed or empty page per `unit` and run, with the stop reason.

    Page 1 is always expected, as is the page after any non-empty page. Pagination stops at the
    lowest expected page that has no entries. Finding it takes two aggregations and avoids
    sorting the listing.
    """
    pages_df = holder_requests.selectExpr(
        "request_key AS unit",
        "fetched_at",
        "CAST(page AS bigint) AS page",
        "CASE WHEN payload IS NULL THEN 'failed' WHEN size(payload) = 0 THEN 'empty' ELSE 'read' END"
        " AS state",
    )
    page_markers_df = pages_df.selectExpr(
        "unit",
        "fetched_at",
        """stack(3,
            page, state, false,
            page + 1, NULL, state = 'read' AND page >= 1,
            1L, NULL, true
        ) AS (page, state, called_for)""",
    )
    return (
        page_markers_df.groupBy("unit", "fetched_at", "page")
        .agg(
            expr("coalesce(max(state), 'missing') AS state"),
            expr("any(called_for) AS due"),
        )
        .filter("due AND state <> 'read'")
        .groupBy("unit", "fetched_at")
        .agg(
            F.min("page").cast("int").alias("stop_page"),
            min_by("state", "page").alias("stop_reason"),
        )
    )


def extract_listing_entries(holder_requests: DataFrame) -> DataFrame:
    """Return the entries with a non-null address from the pages before each listing's stop page.

    `position` is the 1-based index within the page. Invalid quantities are null.
    """
    pages_df = (
        filter_answered(holder_requests)
        .withColumnRenamed("request_key", "unit")
        .join(
            prepare_lookup(find_listing_stop_pages(holder_requests)),
            ["unit", "fetched_at"],
        )
        .filter("page >= 1 AND page < stop_page")
    )
    page_columns = ["unit", "fetched_at", "page", "response_id"]
    return (
        pages_df.selectExpr(
            *page_columns, "posexplode(payload) AS (entry_index, entry)"
        )
        .select(
            *page_columns,
            expr("entry_index + 1 AS position"),
            "entry.address",
            parse_quantity(col("entry.quantity")).alias("quantity"),
        )
        .filter("address IS NOT NULL")
    )


def deduplicate_holders(entries: DataFrame) -> DataFrame:
    """Keep the first entry for each address in a listing."""
    return first_per_key(
        entries, ["unit", "fetched_at", "address"], ["page", "position"]
    )
