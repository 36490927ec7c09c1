"""Reference implementations of this package's queries, in DuckDB SQL over the input tables.

Tests compare each query's output with its reference SQL. No job runs this SQL.
"""

TOTALS_CTES = """
details AS (SELECT * FROM tvl_snapshots WHERE address IS DISTINCT FROM 'Overall'),
totals AS (
    SELECT protocol_id, snapshot_date, sum(tvl_usd) AS tvl_usd, 'detail' AS basis,
        count(*) AS detail_rows
    FROM details GROUP BY ALL
    UNION ALL
    SELECT protocol_id, snapshot_date, max(tvl_usd), 'overall', 0
    FROM tvl_snapshots ANTI JOIN details USING (protocol_id, snapshot_date) GROUP BY ALL
)"""

PROTOCOL_DAILY_TVL = f"WITH {TOTALS_CTES} SELECT * FROM totals"

STORED_DAILY_TVL = PROTOCOL_DAILY_TVL

TVL_ASSET_COMPOSITION = f"""
WITH {TOTALS_CTES},
parts AS (
    SELECT protocol_id, snapshot_date, asset_id, sum(tvl_usd) AS usd,
        count(DISTINCT address) AS addresses,
        sum(usd) OVER (PARTITION BY protocol_id, snapshot_date) AS of_protocol,
        sum(usd) OVER (PARTITION BY asset_id, snapshot_date) AS of_asset
    FROM details GROUP BY protocol_id, snapshot_date, asset_id
)
SELECT protocol_id, snapshot_date, asset_id, asset_symbol, usd AS tvl_usd, addresses,
    CASE WHEN of_protocol > 0 THEN usd / of_protocol END AS share_of_protocol,
    CASE WHEN of_asset > 0 THEN usd / of_asset END AS share_of_asset
FROM parts LEFT JOIN tokens USING (asset_id)
"""

TVL_CHANGE_BREAKDOWN = """
WITH held AS (
    SELECT protocol_id, snapshot_date, address, sum(tvl_usd) AS usd
    FROM tvl_snapshots WHERE address <> 'Overall' GROUP BY ALL
),
steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY protocol_id ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT protocol_id, snapshot_date FROM held) QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT s.*, address,
        max(usd) FILTER (h.snapshot_date = s.snapshot_date) AS new,
        max(usd) FILTER (h.snapshot_date = s.previous_date) AS old
    FROM steps s JOIN held h
        ON h.protocol_id = s.protocol_id AND h.snapshot_date IN (s.snapshot_date, s.previous_date)
    GROUP BY ALL
)
SELECT protocol_id, snapshot_date, previous_date,
    coalesce(sum(new) FILTER (old IS NULL), 0) AS opened_usd,
    coalesce(sum(old) FILTER (new IS NULL), 0) AS closed_usd,
    coalesce(sum(new - old) FILTER (new > old), 0) AS grown_usd,
    coalesce(sum(old - new) FILTER (new < old), 0) AS shrunk_usd,
    opened_usd - closed_usd + grown_usd - shrunk_usd AS net_usd
FROM compared GROUP BY protocol_id, snapshot_date, previous_date
"""

DAILY_TVL_VOLATILITY = f"""
WITH {TOTALS_CTES}
SELECT t.protocol_id, t.snapshot_date, count(*)::INT AS days_counted,
    if(count(DISTINCT w.tvl_usd) > 1, stddev_samp(w.tvl_usd), 0) AS volatility_usd,
    CASE WHEN sum(w.tvl_usd) > 0 THEN volatility_usd / avg(w.tvl_usd) END AS relative_volatility
FROM totals t JOIN totals w
    ON w.protocol_id = t.protocol_id AND t.snapshot_date - w.snapshot_date BETWEEN 0 AND 6
GROUP BY t.protocol_id, t.snapshot_date
"""

TVL_ANOMALY_FLAGS = f"""
WITH {TOTALS_CTES}
SELECT t.protocol_id, t.snapshot_date, t.tvl_usd, avg(b.tvl_usd) AS baseline_mean,
    if(count(DISTINCT b.tvl_usd) > 1, stddev_samp(b.tvl_usd), 0) AS baseline_stddev,
    (t.tvl_usd - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    if(baseline_stddev = 0, t.tvl_usd <> min(b.tvl_usd), abs(z_score) > 3) AS is_anomaly
FROM totals t JOIN totals b
    ON b.protocol_id = t.protocol_id AND t.snapshot_date - b.snapshot_date BETWEEN 1 AND 7
GROUP BY t.protocol_id, t.snapshot_date, t.tvl_usd HAVING count(*) >= 4
"""

TVL_TREND_FORECAST = f"""
WITH {TOTALS_CTES},
lines AS (
    SELECT protocol_id, count(*)::INT AS days_fitted, regr_slope(tvl_usd, x) AS slope_usd,
        regr_intercept(tvl_usd, x) AS intercept
    FROM (SELECT *, snapshot_date - DATE '2025-01-10' AS x FROM totals)
    WHERE x BETWEEN -27 AND 0 GROUP BY protocol_id HAVING count(*) >= 7
)
SELECT protocol_id, DATE '2025-01-10' + ahead::INT AS forecast_date, days_fitted, slope_usd,
    greatest(intercept + slope_usd * ahead, 0) AS forecast_usd
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM lines)
"""

PROTOCOL_OVERVIEW = f"""
WITH {TOTALS_CTES},
latest AS (
    SELECT * FROM totals WHERE snapshot_date <= DATE '2025-01-10'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY protocol_id)
)
SELECT protocol_name, protocol_segment, snapshot_date, tvl_usd,
    tvl_usd - (SELECT arg_max(e.tvl_usd, e.snapshot_date) FROM totals e
               WHERE e.protocol_id = l.protocol_id AND e.snapshot_date <= l.snapshot_date - 7)
        AS change_7d_usd,
    CASE WHEN sum(tvl_usd) OVER () > 0 THEN tvl_usd / sum(tvl_usd) OVER () END AS market_share,
    CASE WHEN tvl_usd IS NOT NULL THEN rank() OVER (ORDER BY tvl_usd DESC NULLS LAST) END::INT
        AS tvl_rank
FROM protocols LEFT JOIN latest l USING (protocol_id)
"""

TVL_WEEKLY_ROLLUP = f"""
WITH {TOTALS_CTES},
weeks AS (
    SELECT protocol_id, date_trunc('week', snapshot_date)::DATE AS week_start,
        arg_max(tvl_usd, snapshot_date) AS usd
    FROM totals GROUP BY ALL
)
SELECT week_start, grain,
    CASE WHEN grain LIKE 'chain%' THEN chain END AS chain_name,
    CASE WHEN grain LIKE '%segment' THEN segment END AS protocol_segment,
    sum(usd) AS tvl_usd, count(*) AS protocol_count
FROM (SELECT week_start, usd, chain_name AS chain, protocol_segment AS segment,
          unnest(['chain_segment', 'chain', 'segment', 'all']) AS grain
      FROM weeks JOIN protocols USING (protocol_id))
GROUP BY ALL
"""

TVL_CHART_SERIES = f"""
WITH {TOTALS_CTES},
days AS (
    SELECT protocol_id, unnest(generate_series(
        min(snapshot_date), (SELECT max(snapshot_date) FROM totals), INTERVAL 1 DAY))::DATE AS day
    FROM totals GROUP BY protocol_id
)
SELECT protocol_name, day AS snapshot_date, tvl_usd, (day - t.snapshot_date)::INT AS age_days,
    tvl_usd - lag(tvl_usd) OVER (PARTITION BY d.protocol_id ORDER BY day) AS change_usd
FROM days d
ASOF JOIN totals t ON d.protocol_id = t.protocol_id AND d.day >= t.snapshot_date
JOIN protocols p ON p.protocol_id = d.protocol_id
"""
