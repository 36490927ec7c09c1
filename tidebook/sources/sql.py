"""DuckDB reference SQL for this package's queries, defined over the input tables.

The tests compare each query's result with its reference SQL. No job runs this SQL.
"""

# Shared CTEs that decode the API responses.
DECODED_CTES = """
judged AS (
    SELECT *,
        CASE WHEN source_name IN ('holders', 'utxos') THEN page END AS request_page,
        CASE WHEN status <> 200 THEN 'http_error'
             WHEN coalesce(body, '') = '' THEN 'no_body'
             WHEN doc IS NULL THEN 'not_json'
             WHEN source_name = 'prices' AND json_type(doc) = 'OBJECT'
               OR source_name IN ('holders', 'utxos') AND json_type(doc) = 'ARRAY'
               OR source_name = 'protocol_tvl' AND json_type(doc) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR source_name = 'pools' AND json_type(doc, '$.data') = 'ARRAY' THEN 'good'
             ELSE 'wrong_shape' END AS verdict
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses)
),
answers AS (
    SELECT * FROM judged WHERE verdict = 'good'
    QUALIFY response_id = min(response_id)
        OVER (PARTITION BY source_name, request_key, fetched_at, request_page)
),
price_entries AS (
    SELECT fetched_at, doc, unnest(json_keys(doc)) AS feed_id
    FROM answers WHERE source_name = 'prices' AND request_key = 'usd'
),
quotes AS (
    SELECT feed_id, fetched_at, try_cast(usd ->> '$' AS DECIMAL(20, 8)) AS price_usd
    FROM (SELECT *, json_extract(doc, '/' || feed_id || '/usd') AS usd FROM price_entries)
    WHERE json_type(usd) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND price_usd IS NOT NULL
),
vendor_totals AS (
    SELECT request_key AS tvl_slug, fetched_at, try_cast(body AS DECIMAL(38, 8)) AS tvl_usd
    FROM answers WHERE source_name = 'protocol_tvl' AND tvl_usd IS NOT NULL
),
pool_lists AS (
    SELECT request_key AS protocol_name, fetched_at,
        [a ->> '$' FOR a IN json_extract(doc, '$.data[*].poolAddress') IF json_type(a) = 'VARCHAR']
            AS addresses
    FROM answers WHERE source_name = 'pools'
),
pool_entries AS (
    SELECT protocol_name, fetched_at,
        generate_subscripts(addresses, 1)::INT AS position, unnest(addresses) AS address
    FROM pool_lists
),
listed_pages AS (
    SELECT request_key AS unit, fetched_at, page, doc -> '$[*]' AS entries
    FROM answers WHERE source_name = 'holders' AND page >= 1 AND json_array_length(doc) > 0
    QUALIFY page = row_number() OVER (PARTITION BY request_key, fetched_at ORDER BY page)
),
listings AS (
    SELECT unit, fetched_at, entry ->> '$.address' AS address, page, position,
        CASE WHEN regexp_full_match(entry -> '$.quantity', '"[0-9]{1,20}"')
             THEN (entry ->> '$.quantity')::DECIMAL(20, 0) END AS quantity
    FROM (SELECT *, generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS entry
          FROM listed_pages)
    WHERE json_type(entry, '$.address') = 'VARCHAR'
),
outputs AS (
    SELECT address, fetched_at, page, generate_subscripts(utxos, 1)::INT AS utxo_position,
        unnest(utxos) -> '$.amount[*]' AS entries
    FROM (SELECT request_key AS address, fetched_at, page, doc -> '$[*]' AS utxos
          FROM answers WHERE source_name = 'utxos')
),
amounts AS (
    SELECT address, fetched_at, page, utxo_position, amount_position, entry ->> '$.unit' AS unit,
        try_cast(entry ->> '$.quantity' AS DECIMAL(20, 0)) AS quantity
    FROM (SELECT *, generate_subscripts(entries, 1)::INT AS amount_position, unnest(entries) AS entry
          FROM outputs)
    WHERE json_type(entry, '$.unit') = 'VARCHAR'
      AND regexp_full_match(entry -> '$.quantity', '"[0-9]{1,20}"')
)"""

UNIT_TOKENS_CTE = """
unit_tokens AS (
    SELECT * FROM tokens WHERE unit IS NOT NULL
    QUALIFY asset_id = min(asset_id) OVER (PARTITION BY unit)
)"""

ASSET_HOLDER_SCAN = f"""
WITH {DECODED_CTES}
SELECT * FROM listings
QUALIFY row_number() OVER (PARTITION BY unit, fetched_at, address ORDER BY page, position) = 1
"""

UTXO_AMOUNT_SCAN = f"WITH {DECODED_CTES} SELECT * FROM amounts"

PRICE_QUOTE_SCAN = f"WITH {DECODED_CTES} SELECT * FROM quotes"

PROTOCOL_TVL_SCAN = f"WITH {DECODED_CTES} SELECT * FROM vendor_totals"

POOL_LIST_SCAN = f"WITH {DECODED_CTES} SELECT * FROM pool_entries"

TRACKED_QUOTE_JOIN = f"""
WITH {DECODED_CTES}
SELECT asset_symbol, fetched_at, price_usd, token_unit[:56] AS policy_id, token_unit[57:] AS name_hex
FROM quotes JOIN (
    SELECT *, CASE WHEN regexp_full_match(unit, '([0-9a-f]{{2}}){{28,60}}') THEN unit END AS token_unit
    FROM tokens
) USING (feed_id)
"""

FAILED_REQUESTS = f"""
WITH {DECODED_CTES}
SELECT source_name, request_key, fetched_at, arg_min(page, response_id) AS page,
    min(response_id) AS response_id, arg_min(status, response_id) AS status
FROM judged
WHERE source_name IN ('holders', 'utxos', 'pools', 'protocol_tvl', 'prices')
GROUP BY source_name, request_key, fetched_at, request_page
HAVING NOT bool_or(verdict = 'good')
"""

ASSET_IDENTITY = f"""
WITH {UNIT_TOKENS_CTE}
SELECT unit,
    CASE WHEN unit = 'lovelace' THEN 'native'
         WHEN regexp_full_match(unit, '[0-9a-f]{{56,120}}') AND length(unit) % 2 = 0 THEN 'token'
         ELSE 'invalid' END AS kind,
    CASE WHEN kind = 'token' THEN unit[:56] END AS policy_id,
    CASE WHEN kind = 'token' THEN unit[57:] END AS name_hex,
    CASE WHEN kind = 'native' THEN 'ADA' ELSE coalesce(t.asset_symbol, unit) END AS asset_symbol
FROM (SELECT DISTINCT unit FROM address_holdings) LEFT JOIN unit_tokens t USING (unit)
"""

WAREHOUSE_EXPORT = """
WITH snapshots AS (
    SELECT 'fact_tvl' AS table_name, snapshot_id, protocol_id, asset_id, snapshot_date, address, tvl_usd AS value,
        data_source, observed_at
    FROM tvl_snapshots
    UNION ALL SELECT 'fact_wallet', *, NULL FROM wallet_snapshots
),
checked AS (
    SELECT *, greatest(length(address), length(data_source), 0) <= 255
        AND protocol_id IN (SELECT protocol_id FROM protocols
                            WHERE greatest(length(protocol_name), length(protocol_segment), length(chain_name)) <= 255)
        AND (asset_id IS NULL OR asset_id IN (
            SELECT asset_id FROM tokens
            WHERE greatest(length(asset_symbol), length(asset_name), length(unit) - 56) <= 255)) AS is_usable
    FROM snapshots
),
facts AS (
    SELECT table_name, snapshot_date, value, is_usable AND 1 = row_number() OVER (
        PARTITION BY table_name, protocol_id, asset_id, snapshot_date, address, is_usable
        ORDER BY observed_at, snapshot_id) AS is_kept
    FROM checked
    UNION ALL SELECT 'raw_prices', observed_at::DATE, price_usd, length(feed_id) <= 255 FROM price_ticks
)
SELECT table_name, snapshot_date, count(*) FILTER (is_kept) AS exported_rows, min(id) FILTER (is_kept) AS first_id,
    max(id) FILTER (is_kept) AS last_id, sum(value) FILTER (is_kept) AS value_total,
    count(*) FILTER (NOT is_kept) AS left_out_rows
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, is_kept ORDER BY snapshot_date) AS id FROM facts)
GROUP BY ALL
"""
