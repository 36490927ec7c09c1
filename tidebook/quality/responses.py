"""Data quality checks for raw API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, when

from tidebook.functions.payloads import is_json, with_parsed_json
from tidebook.functions.statistics import distinct_estimate, distinct_sketch
from tidebook.operators.keyed import prepare_lookup, settings_array
from tidebook.session import staged
from tidebook.sources.responses import (
    HTTP_OK,
    filter_answered,
    matches_source_schema,
    find_listing_stop_pages,
    parse_quoted_price,
    request_page_number,
)
from tidebook.warehouse import Warehouse
from tidebook.warehouse.writes import quarantine

# Values below this limit fit the price type regardless of rounding, so they can skip the conversion check.
_SAFE_PRICE_LIMIT = 1e11


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and label each with the first matching `outcome`.

    The outcomes are 'http_error', 'no_body', 'not_json', 'wrong_shape', 'superseded' (the request
    has an earlier valid response) and 'answer'. Only invalid responses keep their `body`,
    so the bulk of the data is read once and never shuffled.
    """
    error_type = (
        when(col("status") != HTTP_OK, "http_error")
        .when(expr("coalesce(body, '') = ''"), "no_body")
        .when(~is_json(), "not_json")
        .when(~matches_source_schema(), "wrong_shape")
    )
    validated = staged(
        with_parsed_json(responses, col("body"))
        .withColumns({"fault": error_type, "part": request_page_number()})
        .withColumn("body", expr("if(fault IS NULL, NULL, body)"))
        .select(*responses.columns, "fault", "part")
        .distinct()
    )

    # Few requests have multiple valid responses, so only those are joined back.
    request_cols = ["source_name", "request_key", "fetched_at", "part"]
    multi_response_requests = (
        validated.filter("fault IS NULL")
        .groupBy(*request_cols)
        .agg(F.min("response_id").alias("answer_id"), count("*").alias("good"))
        .filter("good > 1")
    )
    outcome_expr = "coalesce(fault, if(response_id > answer_id, 'superseded', 'answer')) AS outcome"
    return validated.join(
        prepare_lookup(multi_response_requests), request_cols, "left"
    ).selectExpr(*responses.columns, outcome_expr)


def quarantine_responses(warehouse: Warehouse, classified: DataFrame) -> None:
    """Quarantine responses whose outcome is not 'answer', recording the outcome as the violation."""
    violations_expr = """array(struct(
        CASE outcome WHEN 'http_error' THEN 'status' WHEN 'superseded' THEN 'response_id'
            ELSE 'body' END AS column_name,
        outcome AS violation))"""
    rejected = classified.filter("outcome <> 'answer'").withColumn(
        "violations", expr(violations_expr)
    )
    quarantine(warehouse, "response_validation", rejected, "fetched_at")


def find_unquoted_tokens(price_requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the unquoted tokens for each answered price request, with reason 'absent' or 'no_price'."""
    tracked_tokens = settings_array(
        tokens.select("asset_symbol", "feed_id").filter("feed_id IS NOT NULL")
    )

    def is_unquoted(token: Column) -> Column:
        raw_price = col("payload")[token["feed_id"]]
        return when(
            F.abs(raw_price.try_cast("double")) < _SAFE_PRICE_LIMIT, False
        ).otherwise(parse_quoted_price(raw_price).isNull())

    unquoted = F.filter("wanted", is_unquoted)
    return (
        filter_answered(price_requests)
        .withColumn("wanted", tracked_tokens)
        .select("fetched_at", "payload", inline(unquoted))
        .selectExpr(
            "fetched_at",
            "asset_symbol",
            "feed_id",
            "if(map_contains_key(payload, feed_id), 'no_price', 'absent') AS reason",
        )
    )


def audit_listings(holder_requests: DataFrame) -> DataFrame:
    """Report where and why pagination stopped, and the number of entries read and lost, per unit and run."""
    listing_key = ["unit", "fetched_at"]
    pages = holder_requests.selectExpr(
        "request_key AS unit",
        "fetched_at",
        "page",
        "coalesce(array_size(payload), 0) AS entries",
    )
    return (
        pages.join(
            prepare_lookup(find_listing_stop_pages(holder_requests)), listing_key
        )
        .groupBy(*listing_key, "stop_page", "stop_reason")
        .agg(
            expr("sum(if(page >= 1 AND page < stop_page, entries, 0)) AS entries_read"),
            expr("sum(if(page > stop_page, entries, 0)) AS entries_lost"),
        )
        .withColumn("is_complete", expr("stop_reason = 'empty' AND entries_lost = 0"))
    )


def find_frequent_targets(responses: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (source, request key) pairs that account for at least `min_share` of all calls.

    The total is estimated with a sketch, so targets between half of `min_share` and `min_share` may
    or may not appear. Redeliveries can only inflate a raw row count, so prefiltering on it misses no
    candidates. Only the candidates' response IDs are then deduplicated, using bitmaps, for exact counts.
    """
    target_key = ["source_name", "request_key"]
    (estimated_total,) = responses.agg(
        distinct_estimate(distinct_sketch("response_id"))
    ).first()
    threshold = 0.75 * min_share * estimated_total
    candidates = (
        responses.groupBy(*target_key).count().filter(col("count") >= threshold)
    )
    return (
        responses.join(prepare_lookup(candidates), target_key, "left_semi")
        .groupBy(*target_key, expr("shiftright(response_id, 6) AS block"))
        .agg(expr("bit_count(bit_or(shiftleft(1L, int(response_id & 63)))) AS calls"))
        .groupBy(*target_key)
        .agg(F.sum("calls").alias("calls"))
        .filter(col("calls") >= threshold)
    )
