"""DuckDB reference SQL for this package's queries, written against the input tables.

Tests compare each query's result with its reference SQL. No job runs this SQL.
"""

from tidebook.sources.sql import DECODED_CTES

RESPONSE_VALIDATION = f"""
WITH {DECODED_CTES}
SELECT source_name, fetched_at::DATE AS fetch_date, outcome, count(*) AS responses
FROM (
    SELECT *, CASE WHEN verdict <> 'good' THEN verdict
                   WHEN response_id IN (SELECT response_id FROM answers) THEN 'answer'
                   ELSE 'superseded' END AS outcome
    FROM judged
) GROUP BY ALL
"""

MISSING_QUOTES = f"""
WITH {DECODED_CTES},
wanted AS (
    SELECT fetched_at, asset_symbol, feed_id, doc FROM answers, tokens
    WHERE source_name = 'prices' AND request_key = 'usd' AND feed_id IS NOT NULL
)
SELECT fetched_at, asset_symbol, feed_id,
    if(list_contains(json_keys(doc), feed_id), 'no_price', 'absent') AS reason
FROM wanted ANTI JOIN quotes USING (fetched_at, feed_id)
"""

HOLDER_LISTING_AUDIT = f"""
WITH {DECODED_CTES},
pages AS (
    SELECT request_key AS unit, fetched_at, page,
        arg_min(json_array_length(doc), response_id) FILTER (verdict = 'good') AS entries
    FROM judged WHERE source_name = 'holders' GROUP BY ALL
),
stops AS (
    SELECT *, 1 + (SELECT count(*) FROM listed_pages l
                   WHERE l.unit = p.unit AND l.fetched_at = p.fetched_at)::INT AS stop_page
    FROM pages p
)
SELECT unit, fetched_at, stop_page,
    coalesce(max(if(entries = 0, 'empty', 'failed')) FILTER (page = stop_page), 'missing')
        AS stop_reason,
    coalesce(sum(entries) FILTER (page BETWEEN 1 AND stop_page), 0)::BIGINT AS entries_read,
    coalesce(sum(entries) FILTER (page > stop_page), 0)::BIGINT AS entries_lost,
    stop_reason = 'empty' AND entries_lost = 0 AS is_complete
FROM stops GROUP BY unit, fetched_at, stop_page
"""

CONSTRAINT_CHECK = """
WITH cells AS (
    SELECT 'tvl_observations' AS table_name, row_id, column_name, value
    FROM (SELECT observation_id AS row_id, COLUMNS(* EXCLUDE (observation_id))::VARCHAR
          FROM tvl_observations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION
    SELECT 'lending_rates', row_id, column_name, value
    FROM (SELECT rate_id AS row_id, COLUMNS(* EXCLUDE (rate_id))::VARCHAR FROM lending_rates)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT table_name, row_id, column_name,
    CASE WHEN value IS NULL
          AND column_name IN ('protocol_name', 'tvl_usd', 'pool_name', 'supply_apy', 'borrow_apy')
            THEN 'missing'
         WHEN length(value) > 255 THEN 'too_long'
         WHEN column_name LIKE '%_apy' AND abs(try_cast(value AS DECIMAL(20, 8))) >= 100
            THEN 'out_of_range' END AS violation
FROM cells WHERE violation IS NOT NULL
"""

FOREIGN_KEY_ORPHANS = """
WITH facts AS (
    SELECT 'tvl_snapshots' AS table_name, snapshot_id, protocol_id, asset_id FROM tvl_snapshots
    UNION ALL SELECT 'wallet_snapshots', snapshot_id, protocol_id, asset_id FROM wallet_snapshots
)
SELECT table_name, snapshot_id, 'protocol_id' AS column_name, protocol_id AS missing_id
FROM facts ANTI JOIN protocols USING (protocol_id)
UNION ALL
SELECT table_name, snapshot_id, 'asset_id', asset_id
FROM facts ANTI JOIN tokens USING (asset_id) WHERE asset_id IS NOT NULL
"""

DUPLICATE_KEYS = """
SELECT protocol_id, asset_id, snapshot_date, address, count(*) AS row_count,
    max(snapshot_id) FILTER (place = 1) AS first_snapshot_id,
    sum(tvl_usd) FILTER (place > 1) AS excess_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY protocol_id, asset_id, snapshot_date, address
                                 ORDER BY observed_at, snapshot_id) AS place
    FROM tvl_snapshots
) GROUP BY ALL HAVING count(*) > 1
"""

PRICE_FEED_GAPS = """
WITH heard AS (
    SELECT feed_id, observed_at FROM price_ticks SEMI JOIN tokens USING (feed_id) WHERE price_usd > 0
),
instants AS (
    FROM heard
    UNION
    SELECT feed_id, unnest((SELECT [min(observed_at), max(observed_at)] FROM price_ticks))
    FROM tokens WHERE feed_id IS NOT NULL
)
SELECT *, NOT EXISTS (FROM heard h WHERE h.feed_id = g.feed_id AND h.observed_at > gap_start) AS is_open
FROM (
    SELECT feed_id, observed_at AS gap_start,
        lead(observed_at) OVER (PARTITION BY feed_id ORDER BY observed_at) AS gap_end
    FROM instants
) g WHERE gap_end - gap_start > INTERVAL 24 HOUR
"""

PRICE_OUTLIER_TICKS = """
WITH days AS (
    SELECT feed_id, observed_at::DATE AS day, count(*) AS n,
        list_sort(list(price_usd))[(count(*) + 1) // 2] AS median_usd
    FROM price_ticks WHERE price_usd > 0 GROUP BY ALL
)
SELECT tick_id, t.feed_id, observed_at, price_usd, median_usd,
    CASE WHEN price_usd <= 0 THEN 'not_positive'
         WHEN n >= 3 AND price_usd > 2 * median_usd THEN 'high'
         WHEN n >= 3 AND price_usd < 0.5 * median_usd THEN 'low' END AS reason
FROM price_ticks t LEFT JOIN days d ON d.feed_id = t.feed_id AND d.day = t.observed_at::DATE
WHERE reason IS NOT NULL
"""

TVL_RECONCILIATION = """
SELECT protocol_id, snapshot_date,
    sum(tvl_usd) FILTER (address IS DISTINCT FROM 'Overall') AS detail_usd,
    max(tvl_usd) FILTER (address = 'Overall' AND tvl_usd > 0) AS vendor_usd,
    detail_usd - vendor_usd AS gap_usd,
    CASE WHEN vendor_usd IS NULL THEN 'no_vendor' WHEN detail_usd IS NULL THEN 'no_detail'
         WHEN abs(gap_usd) <= 0.05 * vendor_usd THEN 'agrees' ELSE 'differs' END AS verdict
FROM tvl_snapshots GROUP BY protocol_id, snapshot_date
"""

SNAPSHOT_COVERAGE = """
WITH snapshots AS (
    SELECT protocol_id, snapshot_date AS d, if(address = 'Overall', 'overall', 'detail') AS kind FROM tvl_snapshots
    UNION ALL SELECT protocol_id, snapshot_date, 'wallet' FROM wallet_snapshots
),
days AS (
    SELECT protocol_id, unnest(generate_series(min(d), DATE '2025-01-10', INTERVAL 1 DAY))::DATE AS d
    FROM snapshots GROUP BY protocol_id
)
SELECT protocol_id, protocol_name, d AS calendar_date, strftime(d, '%Y%m%d')::INT AS time_id,
    year(d)::SMALLINT AS year, month(d)::SMALLINT AS month, day(d)::SMALLINT AS day,
    dayofweek(d)::SMALLINT AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
    quarter(d)::SMALLINT AS quarter, weekofyear(d)::SMALLINT AS week_of_year,
    count(*) FILTER (kind = 'overall') AS overall_rows, count(*) FILTER (kind = 'detail') AS detail_rows,
    count(*) FILTER (kind = 'wallet') AS wallet_rows
FROM days JOIN protocols USING (protocol_id) LEFT JOIN snapshots USING (protocol_id, d)
GROUP BY protocol_id, protocol_name, d
"""
