"""DuckDB reference SQL for this package's queries, written against the input tables.

Tests compare each query's output with its reference SQL. No job runs this SQL.
"""

from tidebook.markets.sql import PRICE_CTES
from tidebook.sources.sql import UNIT_TOKENS_CTE

_WALLET_BALANCES_CTE = """
sums AS (
    SELECT protocol_id, snapshot_date, wallet_address, sum(balance_usd) AS usd
    FROM wallet_snapshots GROUP BY ALL HAVING usd > 0
)"""

HOLDER_CONCENTRATION = f"""
WITH {_WALLET_BALANCES_CTE},
pairs AS (
    SELECT protocol_id, snapshot_date, sum(abs(a.usd - b.usd)) / 2 AS differences
    FROM sums a JOIN sums b USING (protocol_id, snapshot_date) GROUP BY ALL
)
SELECT protocol_id, snapshot_date, count(*) AS wallets, sum(usd) AS total_usd,
    list_sum(max(usd, 10)) / total_usd * 100 AS top10_pct, sum(usd ** 2) / total_usd ** 2 AS hhi,
    differences / wallets / total_usd AS gini,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY protocol_id) AS is_latest
FROM sums JOIN pairs USING (protocol_id, snapshot_date)
GROUP BY protocol_id, snapshot_date, differences
"""

TOP_WALLET_CHANGES = """
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY protocol_id, asset_id ORDER BY snapshot_date) AS step,
        row_number() OVER (PARTITION BY protocol_id, asset_id, snapshot_date
                           ORDER BY balance_usd DESC, wallet_address)::INT AS place
    FROM (FROM wallet_snapshots QUALIFY snapshot_id = min(snapshot_id)
              OVER (PARTITION BY protocol_id, asset_id, snapshot_date, wallet_address))
),
earlier AS (SELECT * REPLACE (step + 1 AS step) FROM ranked),
steps AS (
    FROM (SELECT DISTINCT protocol_id, asset_id, step, snapshot_date FROM ranked)
    JOIN (SELECT DISTINCT protocol_id, asset_id, step, snapshot_date AS previous_date FROM earlier)
        USING (protocol_id, asset_id, step)
)
SELECT protocol_id, asset_id, s.snapshot_date, wallet_address, previous_date,
    CASE WHEN n.place <= 10 AND e.place <= 10 THEN 'stayed'
         WHEN n.place <= 10 THEN 'entered' ELSE 'left' END AS movement,
    CASE WHEN n.place <= 10 THEN n.place END AS wallet_rank,
    CASE WHEN e.place <= 10 THEN e.place END AS previous_rank,
    n.balance_usd, e.balance_usd AS previous_balance_usd
FROM ranked n FULL JOIN earlier e USING (protocol_id, asset_id, step, wallet_address)
JOIN steps s USING (protocol_id, asset_id, step) WHERE n.place <= 10 OR e.place <= 10
"""

PROTOCOL_WALLET_OVERLAP = f"""
WITH {_WALLET_BALANCES_CTE},
named AS (
    SELECT *, count(*) OVER (PARTITION BY protocol_id, snapshot_date) AS size
    FROM sums JOIN protocols USING (protocol_id)
)
SELECT snapshot_date, a.protocol_name AS protocol_a, b.protocol_name AS protocol_b,
    count(*) AS shared_wallets, count(*) / (max(a.size + b.size) - count(*)) AS jaccard,
    sum(least(a.usd, b.usd)) AS shared_usd
FROM named a JOIN named b USING (snapshot_date, wallet_address)
WHERE a.protocol_name < b.protocol_name GROUP BY ALL
"""

HOLDINGS_USD_VALUATION = f"""
WITH {PRICE_CTES}, {UNIT_TOKENS_CTE}
SELECT holding_id, asset_symbol, price_usd, t.observed_at AS priced_at,
    quantity / 10 ** decimals * price_usd AS value_usd
FROM (SELECT DISTINCT * FROM address_holdings LEFT JOIN unit_tokens USING (unit)
      WHERE quantity IS NOT NULL) h
ASOF LEFT JOIN ticks t ON t.feed_id = h.feed_id AND h.observed_at >= t.observed_at
"""

PORTFOLIO_VALUE = f"""
WITH {PRICE_CTES}, {UNIT_TOKENS_CTE},
readings AS (SELECT * FROM address_holdings WHERE quantity IS NOT NULL),
weeks AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(observed_at)), max(observed_at), INTERVAL 7 DAY))::DATE + 6 AS week_end
    FROM readings
),
held AS (
    SELECT address, week_end, unit, arg_max(quantity, (observed_at, holding_id)) AS quantity
    FROM readings JOIN weeks ON observed_at::DATE <= week_end GROUP BY ALL
)
SELECT address, week_end,
    coalesce(sum(quantity / 10 ** decimals * close) FILTER (quantity > 0), 0) AS value_usd,
    count(*) FILTER (quantity > 0 AND close IS NOT NULL) AS priced_units,
    count(*) FILTER (quantity > 0 AND close IS NULL) AS unpriced_units
FROM (FROM held LEFT JOIN unit_tokens USING (unit)) h
ASOF LEFT JOIN closes c ON c.feed_id = h.feed_id AND h.week_end >= c.day GROUP BY ALL
"""
