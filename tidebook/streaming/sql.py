"""DuckDB reference SQL for this package's queries, defined over the input tables.

The tests compare each query's result with its reference SQL. No job runs this SQL.
"""

from tidebook.plans.sql import RAW_PRICE_APPEND
from tidebook.sources.sql import DECODED_CTES, UNIT_TOKENS_CTE

STREAM_SNAPSHOT_INGEST = """
SELECT protocol_name, asset_symbol, observed_at::DATE AS snapshot_date, address, observation_id,
    tvl_usd, data_source, observed_at
FROM tvl_observations
WHERE protocol_name IS NOT NULL AND tvl_usd IS NOT NULL
  AND greatest(length(protocol_name), length(protocol_segment), length(asset_symbol),
               length(address), length(data_source)) <= 255
QUALIFY row_number() OVER (
    PARTITION BY protocol_name, asset_symbol, snapshot_date, address ORDER BY observation_id) = 1
"""

STREAM_CURRENT_TVL = """
SELECT protocol_name, snapshot_date, sum(usd) AS tvl_usd, count(*) AS positions,
    max(read_at) AS updated_at
FROM (
    SELECT protocol_name, asset_symbol, address, observed_at::DATE AS snapshot_date,
        arg_max(tvl_usd, (observed_at, observation_id)) AS usd, max(observed_at) AS read_at
    FROM tvl_observations
    WHERE protocol_name IS NOT NULL AND tvl_usd IS NOT NULL AND address <> 'Overall' GROUP BY ALL
) GROUP BY ALL
"""

STREAM_OPEN_DAY_TVL = STREAM_CURRENT_TVL

STREAM_DAILY_PRICE = """
SELECT asset_symbol, observed_at::DATE AS price_date, price_usd, observed_at
FROM price_ticks JOIN tokens USING (feed_id)
QUALIFY row_number() OVER (
    PARTITION BY asset_id, price_date ORDER BY observed_at DESC, tick_id DESC) = 1
"""

STREAM_RAW_PRICE_LOG = RAW_PRICE_APPEND

STREAM_PRICE_ALERTS = """
SELECT rule_id, observed_at::DATE AS alert_date, tick_id, price_usd, observed_at
FROM price_ticks JOIN alert_rules ON subject = feed_id
WHERE metric_name = 'price_usd' AND price_usd > 0
  AND (direction = 'above' AND price_usd > threshold OR direction = 'below' AND price_usd < threshold)
QUALIFY tick_id = min(tick_id) OVER (PARTITION BY rule_id, alert_date)
"""

STREAM_COLLATERAL_VALUE = f"""
WITH {DECODED_CTES}, {UNIT_TOKENS_CTE}
SELECT fetched_at, address, quantity,
    coalesce(round(quantity * price_usd * 0.000001, 8), 0)::DECIMAL(38, 8) AS value_usd,
    price_usd IS NOT NULL AS priced
FROM (SELECT fetched_at, address, unit, sum(quantity) AS quantity
      FROM amounts WHERE unit = 'lovelace' GROUP BY ALL)
LEFT JOIN unit_tokens USING (unit) LEFT JOIN quotes USING (feed_id, fetched_at)
"""

STREAM_TOP_HOLDERS = """
SELECT unit, row_number() OVER (PARTITION BY unit ORDER BY quantity DESC, address)::INT AS holder_rank,
    address, quantity, observed_at
FROM (
    SELECT * FROM address_holdings SEMI JOIN tokens USING (unit) WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit, address ORDER BY observed_at DESC, holding_id DESC) = 1
) WHERE quantity > 0 QUALIFY holder_rank <= 10
"""

STREAM_FAILURE_MONITOR = """
SELECT source_name, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS period_start,
    count(*) AS responses, count(*) FILTER (status <> 200) AS failures,
    count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status = 504) AS timeouts,
    failures > 0.05 * responses AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY source_name, period_start
"""
