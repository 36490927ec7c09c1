"""Reference DuckDB SQL for this package's queries, written against the input tables.

Tests compare each query's result with its reference SQL. No job runs this SQL.
"""

from tidebook.plans.sql import APY_SNAPSHOT_LOAD, RISK_METRICS_LOAD, TOKEN_PRICE_LOAD

TVL_SERVING_VIEW = """
SELECT snapshot_id, protocol_name, protocol_segment, chain_name, asset_symbol, snapshot_date,
    address, observed_at AS snapshot_time, tvl_usd AS tvl
FROM tvl_snapshots JOIN protocols USING (protocol_id) LEFT JOIN tokens USING (asset_id)
"""

LATEST_TVL = """
SELECT protocol_name, snapshot_id, address, tvl_usd AS tvl, observed_at AS snapshot_time
FROM tvl_snapshots JOIN protocols USING (protocol_id)
QUALIFY row_number() OVER (PARTITION BY protocol_id ORDER BY observed_at DESC, snapshot_id) = 1
"""

STORED_LATEST_TVL = LATEST_TVL

KNOWN_POOL_ADDRESSES = """
SELECT protocol_name, row_number() OVER (PARTITION BY protocol_id ORDER BY address)::INT AS position,
    address
FROM (SELECT DISTINCT protocol_id, address FROM tvl_snapshots WHERE address <> 'Overall')
JOIN protocols USING (protocol_id) QUALIFY position <= 50
"""

RECENT_RISK_METRICS = """
SELECT lower(protocol_name) AS protocol,
    row_number() OVER (PARTITION BY protocol ORDER BY collected_at DESC, metric_name, reading_id)::INT
        AS position,
    metric_name AS metric, metric_value::DOUBLE AS metric_value,
    replace(strftime(collected_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text
FROM risk_readings QUALIFY position <= 10
"""

PRICE_HISTORY = f"""
WITH stored AS ({TOKEN_PRICE_LOAD})
SELECT p.asset_symbol, asset_name, feed_id, p.price_date,
    row_number() OVER (PARTITION BY p.asset_symbol ORDER BY p.price_date)::INT AS position,
    p.price_usd, p.observed_at,
    p.price_usd / d.price_usd - 1 AS change_1d, p.price_usd / w.price_usd - 1 AS change_7d
FROM stored p JOIN tokens USING (asset_symbol)
LEFT JOIN stored d ON d.asset_symbol = p.asset_symbol AND d.price_date = p.price_date - 1 AND d.price_usd > 0
LEFT JOIN stored w ON w.asset_symbol = p.asset_symbol AND w.price_date = p.price_date - 7 AND w.price_usd > 0
"""

APY_HISTORY = f"""
SELECT protocol_name, asset_symbol, pool AS pool_name, snapshot_date, row_number() OVER days::INT AS position,
    supply_apy, borrow_apy,
    avg(supply_apy) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS supply_mean_7d,
    avg(borrow_apy) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS borrow_mean_7d
FROM (SELECT protocol_name, asset_symbol, pool_name[:-10] AS pool, snapshot_date,
          max(apy_value) FILTER (pool_name LIKE '%Supply') AS supply_apy,
          max(apy_value) FILTER (pool_name LIKE '%Borrow') AS borrow_apy
      FROM ({APY_SNAPSHOT_LOAD}) GROUP BY ALL)
WINDOW days AS (PARTITION BY protocol_name, asset_symbol, pool ORDER BY snapshot_date)
"""

DASHBOARD_TABLES_PUBLISH = f"""
WITH facts AS (
    SELECT 'tvl' AS table_name, protocol_name, asset_symbol, snapshot_date, tvl_usd AS value
    FROM tvl_snapshots JOIN protocols USING (protocol_id) LEFT JOIN tokens USING (asset_id)
    WHERE CASE WHEN protocol_segment IN ('CDP', 'Lending Pool') THEN snapshot_date >= '2024-12-11'
               WHEN protocol_segment = 'DEX' THEN snapshot_date >= '2025-01-03' ELSE true END
    UNION ALL SELECT 'wallet', protocol_name, asset_symbol, snapshot_date, balance_usd
    FROM wallet_snapshots JOIN protocols USING (protocol_id) LEFT JOIN tokens USING (asset_id)
    UNION ALL SELECT 'price', NULL, asset_symbol, price_date, price_usd FROM ({TOKEN_PRICE_LOAD})
    UNION ALL SELECT 'apy', protocol_name, asset_symbol, snapshot_date, apy_value FROM ({APY_SNAPSHOT_LOAD})
    UNION ALL SELECT 'risk', protocol_name, NULL, snapshot_date, NULL FROM ({RISK_METRICS_LOAD})
)
SELECT * EXCLUDE (value), count(*) AS row_count, sum(value) AS value_total FROM facts GROUP BY ALL
"""
