"""Reference DuckDB SQL for this package's queries, written against the input tables.

Tests compare each query's result with its reference SQL. No job runs this SQL.
"""

from tidebook.markets.sql import PRICE_CTES
from tidebook.plans.sql import RUN_CTES, USD_VALUE_EXPR
from tidebook.quality.sql import PRICE_OUTLIER_TICKS
from tidebook.trends.sql import TOTALS_CTES

TVL_VOLATILITY = f"""
WITH {TOTALS_CTES}
SELECT protocol_name,
    coalesce((SELECT stddev_samp(tvl_usd) FROM tvl_snapshots t
              WHERE t.protocol_id = p.protocol_id
                AND snapshot_date BETWEEN '2025-01-04' AND '2025-01-10'), 0) AS row_volatility_usd,
    coalesce((SELECT stddev_samp(tvl_usd) FROM totals t
              WHERE t.protocol_id = p.protocol_id
                AND snapshot_date BETWEEN '2025-01-04' AND '2025-01-10'), 0) AS daily_volatility_usd
FROM protocols p
"""

STORED_WHALE_CONCENTRATION = """
SELECT protocol_id, count(*) AS balances, sum(balance_usd) AS total_usd,
    list_sum(max(balance_usd, 10))::DECIMAL(30, 8) AS top_usd,
    CASE WHEN total_usd >= 0 THEN top_usd / if(total_usd = 0, 1, total_usd) * 100 ELSE 0 END AS whale_concentration_pct
FROM wallet_snapshots WHERE snapshot_date <= '2025-01-10' GROUP BY protocol_id
"""

WHALE_CONCENTRATION = """
WITH known AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY protocol_id) AS latest_date
    FROM wallet_snapshots WHERE snapshot_date <= '2025-01-10'
),
scoped AS (
    SELECT protocol_id, 'history' AS scope, balance_usd FROM known
    UNION ALL
    SELECT protocol_id, 'latest', sum(balance_usd) FROM known
    WHERE snapshot_date = latest_date GROUP BY protocol_id, wallet_address
)
SELECT protocol_name, scope, count(balance_usd) AS balances, coalesce(sum(balance_usd), 0) AS total_usd,
    coalesce(list_sum(max(balance_usd, 10)), 0) AS top_usd,
    CASE WHEN total_usd < 0 THEN 0 ELSE top_usd / if(total_usd = 0, 1, total_usd) * 100 END
        AS whale_concentration_pct
FROM (SELECT *, unnest(['history', 'latest']) AS scope FROM protocols)
LEFT JOIN scoped USING (protocol_id, scope) GROUP BY protocol_name, scope
"""

RISK_THRESHOLD_ALERTS = """
WITH watched AS (
    SELECT rule_id, direction, collected_at, metric_value,
        if(direction = 'above', metric_value > threshold, metric_value < threshold) AS breach
    FROM alert_rules a JOIN risk_readings r
        ON r.metric_name = a.metric_name AND lower(r.protocol_name) = lower(a.subject)
    WHERE direction IN ('above', 'below') AND threshold IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY rule_id, collected_at)
),
runs AS (
    SELECT *, count(*) FILTER (NOT breach) OVER by_time AS run,
        lead(collected_at) OVER by_time AS next_at
    FROM watched WINDOW by_time AS (PARTITION BY rule_id ORDER BY collected_at)
)
SELECT rule_id, min(collected_at) AS started_at, arg_max_null(next_at, collected_at) AS cleared_at,
    count(*) AS readings,
    if(direction = 'above', max(metric_value), min(metric_value)) AS worst_value
FROM runs WHERE breach GROUP BY rule_id, direction, run
"""

CDP_COLLATERAL_RATIO = f"""
WITH {RUN_CTES},
debts AS (
    SELECT unit AS marker_unit, fetched_at, address, ({USD_VALUE_EXPR})::DECIMAL(38, 8) AS debt_usd
    FROM ranked_holders JOIN unit_quotes USING (unit, fetched_at) WHERE debt_usd > 0
),
cover AS (
    SELECT protocol_name, marker_unit, fetched_at, address, sum(coalesce({USD_VALUE_EXPR}, 0)) AS collateral_usd,
        count(*) FILTER (price_usd IS NULL) AS unpriced_units
    FROM (SELECT protocol_name, marker_unit, fetched_at, address, unit, sum(quantity) AS quantity
          FROM held WHERE protocol_segment = 'CDP' GROUP BY ALL)
    LEFT JOIN unit_quotes USING (unit, fetched_at) GROUP BY ALL
)
SELECT protocol_name, fetched_at::DATE AS snapshot_date, address, fetched_at AS observed_at, debt_usd,
    coalesce(cover.collateral_usd, 0) AS collateral_usd, coalesce(unpriced_units, 0) AS unpriced_units,
    coalesce(cover.collateral_usd, 0) / debt_usd AS collateral_ratio
FROM debts JOIN protocols USING (marker_unit)
SEMI JOIN (SELECT request_key AS address, fetched_at FROM answers WHERE source_name = 'utxos')
    USING (address, fetched_at)
LEFT JOIN cover USING (protocol_name, marker_unit, fetched_at, address) WHERE protocol_segment = 'CDP'
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY protocol_name, snapshot_date, address)
"""

PROTOCOL_VALUE_AT_RISK = f"""
WITH sound_ticks AS (FROM price_ticks ANTI JOIN ({PRICE_OUTLIER_TICKS}) USING (tick_id)),
{TOTALS_CTES}, {PRICE_CTES.replace("price_ticks", "sound_ticks")},
exposed AS (
    SELECT *, sum(tvl_usd) OVER (PARTITION BY protocol_id) AS exposed_usd
    FROM (SELECT * FROM details WHERE snapshot_date <= '2025-01-10'
          QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY protocol_id))
    JOIN tokens USING (asset_id) WHERE feed_id IS NOT NULL
),
losses AS (
    SELECT protocol_id, snapshot_date, exposed_usd, day, sum(tvl_usd * (1 - exp(change))) AS loss
    FROM exposed JOIN returns USING (feed_id)
    WHERE change IS NOT NULL AND DATE '2025-01-10' - day BETWEEN 0 AND 364 GROUP BY ALL
)
SELECT * EXCLUDE (tail), list_min(tail) AS value_at_risk_usd, list_avg(tail) AS expected_shortfall_usd,
    list_max(tail) AS worst_loss_usd
FROM (SELECT protocol_id, protocol_name, snapshot_date, exposed_usd, count(*) AS scenarios,
          list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS tail
      FROM losses LEFT JOIN protocols USING (protocol_id) GROUP BY ALL)
"""
