"""Reference DuckDB SQL for this package's queries, written against the input tables.

Tests compare each query's result with that of its reference SQL. No job runs this SQL.
"""

WAREHOUSE_INIT = """
SELECT table_name, n AS rows_loaded, n AS rows_after_repeat, 0::BIGINT AS rows_after_reset
FROM (
    SELECT 'dim_protocol' AS table_name, count(*) AS n FROM protocols
    UNION ALL SELECT 'dim_asset', count(*) FROM tokens
    UNION ALL SELECT 'raw_prices', count(*) FROM price_ticks
    UNION ALL SELECT 'dim_date', coalesce(max(observed_at)::DATE - min(observed_at)::DATE + 1, 0)
        FROM price_ticks
    UNION ALL SELECT unnest(['fact_tvl', 'fact_price', 'fact_apy', 'fact_wallet', 'fact_risk']), 0
)
"""

CALENDAR_DIMENSION = """
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS time_id, year(d)::SMALLINT AS year,
    month(d)::SMALLINT AS month, day(d)::SMALLINT AS day, dayofweek(d)::SMALLINT AS day_of_week,
    dayname(d) AS day_name, monthname(d) AS month_name, quarter(d)::SMALLINT AS quarter,
    weekofyear(d)::SMALLINT AS week_of_year
FROM (
    SELECT unnest(generate_series(make_date(year(min(observed_at)), 1, 1),
        make_date(year(max(observed_at)), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM price_ticks
)
"""

RESOLVE_DATE_KEYS = """
SELECT reading_id, strftime(collected_at, '%Y%m%d')::INT AS time_id,
    collected_at::DATE AS calendar_date, dayname(calendar_date) AS day_name,
    weekofyear(calendar_date)::SMALLINT AS week_of_year
FROM risk_readings
"""

PROTOCOL_KEY_RESOLUTION = """
SELECT protocol_name, protocol_id, protocol_segment, false AS is_new FROM protocols
UNION ALL
SELECT protocol_name,
    (SELECT coalesce(max(protocol_id), 0) FROM protocols) + row_number() OVER (ORDER BY protocol_name),
    first(protocol_segment ORDER BY observed_at, observation_id), true
FROM tvl_observations ANTI JOIN protocols USING (protocol_name)
WHERE length(protocol_name) <= 255 AND coalesce(length(protocol_segment), 0) <= 255
GROUP BY protocol_name
"""

ASSET_KEY_RESOLUTION = """
SELECT asset_symbol, asset_id, asset_name, unit, false AS is_new FROM tokens
UNION ALL
SELECT unit, (SELECT coalesce(max(asset_id), 0) FROM tokens) + row_number() OVER (ORDER BY unit),
    unit, unit, true
FROM (SELECT DISTINCT unit FROM address_holdings) h
WHERE length(unit) <= 255 AND NOT EXISTS (FROM tokens t WHERE h.unit IN (t.unit, t.asset_symbol))
"""

TVL_RETENTION_PRUNE = """
SELECT protocol_id, count(*) FILTER (expired) AS rows_deleted,
    count(*) FILTER (NOT expired) AS rows_kept, min(snapshot_date) FILTER (NOT expired) AS oldest_kept
FROM (
    SELECT *, CASE WHEN protocol_segment IN ('CDP', 'Lending Pool') THEN snapshot_date < '2024-12-11'
                   WHEN protocol_segment = 'DEX' THEN snapshot_date < '2025-01-03'
                   ELSE false END AS expired
    FROM tvl_snapshots LEFT JOIN protocols USING (protocol_id)
) GROUP BY protocol_id
"""

PRICE_LOG_RETENTION = """
SELECT feed_id, observed_at::DATE AS price_date,
    arg_max(price_usd, (observed_at, tick_id)) AS close_usd,
    count(*) FILTER (observed_at::DATE < '2025-01-03') AS ticks_deleted,
    count(*) FILTER (observed_at::DATE >= '2025-01-03') AS ticks_kept
FROM price_ticks GROUP BY ALL
"""
