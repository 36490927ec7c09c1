"""Reference DuckDB SQL for this package's queries, written against the input tables.

Tests compare each query's output with its reference SQL. No job runs this SQL.
"""

from tidebook.sources.sql import UNIT_TOKENS_CTE

PRICE_CTES = """
ticks AS (
    SELECT * FROM price_ticks WHERE price_usd > 0
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY feed_id, observed_at)
),
closes AS (
    SELECT feed_id, observed_at::DATE AS day, arg_max(price_usd, observed_at) AS close
    FROM ticks GROUP BY ALL
),
returns AS (
    SELECT c.*, ln((c.close * 100000000) / (p.close * 100000000)) AS change
    FROM closes c LEFT JOIN closes p ON p.feed_id = c.feed_id AND p.day = c.day - 1
)"""

_POOL_STATE_CTES = """
states AS (
    SELECT *, reserve_a > 0 AND reserve_b > 0 AND unit_a <> unit_b AS live
    FROM pool_reserves WHERE reserve_a IS NOT NULL AND reserve_b IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pool_address ORDER BY observed_at DESC, reserve_id DESC) = 1
),
links AS (
    SELECT pool_address, unit_a AS near, reserve_a AS near_reserve, unit_b AS far,
        reserve_b AS far_reserve
    FROM states WHERE live
    UNION ALL SELECT pool_address, unit_b, reserve_b, unit_a, reserve_a FROM states WHERE live
)"""

PRICE_CANDLES = f"""
WITH {PRICE_CTES},
spans AS (
    SELECT *, coalesce(
        lead(observed_at) OVER (PARTITION BY feed_id, grain, period_start ORDER BY observed_at),
        period_start + ('1 ' || grain)::INTERVAL) AS held_until
    FROM (SELECT *, date_trunc(grain, observed_at) AS period_start
          FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ticks))
)
SELECT feed_id, grain, period_start, arg_min(price_usd, observed_at) AS open_usd,
    max(price_usd) AS high_usd, min(price_usd) AS low_usd,
    arg_max(price_usd, observed_at) AS close_usd, count(*) AS ticks,
    weighted_avg(price_usd::DOUBLE, epoch_us(held_until) - epoch_us(observed_at)) AS twap_usd
FROM spans GROUP BY ALL
"""

TOKEN_PRICE_RISK = f"""
WITH {PRICE_CTES}
SELECT feed_id, count(*)::INT AS close_days, count(change)::INT AS return_days,
    stddev_samp(change) AS daily_volatility, min(change) AS worst_return,
    max(1 - close / peak) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY feed_id ORDER BY day) AS peak FROM returns)
GROUP BY feed_id
"""

PEG_DEVIATION_EPISODES = f"""
WITH {PRICE_CTES},
runs AS (
    SELECT *, count(*) FILTER (NOT is_off) OVER by_time AS run, lead(observed_at) OVER by_time AS next_at
    FROM (SELECT asset_symbol, observed_at, abs(price_usd - peg_usd) AS gap,
              gap > 0.02 * peg_usd AS is_off
          FROM ticks JOIN tokens USING (feed_id) WHERE peg_usd > 0)
    WINDOW by_time AS (PARTITION BY asset_symbol ORDER BY observed_at)
)
SELECT asset_symbol, min(observed_at) AS started_at, arg_max_null(next_at, observed_at) AS recovered_at,
    count(*) AS ticks, max(gap)::DECIMAL(20, 8) AS max_deviation_usd
FROM runs WHERE is_off GROUP BY asset_symbol, run
"""

PRICE_RETURN_CORRELATION = f"""
WITH {PRICE_CTES}
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*)::INT AS shared_days,
    CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
         THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.feed_id < b.feed_id
WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
"""

IMPERMANENT_LOSS = """
WITH readings AS (
    SELECT *, reserve_b / reserve_a AS price, first(observed_at) OVER by_time AS entry_at,
        first(price) OVER by_time AS entry_price
    FROM pool_reserves WHERE reserve_a > 0 AND reserve_b > 0
    WINDOW by_time AS (PARTITION BY pool_address, unit_a, unit_b ORDER BY observed_at, reserve_id)
)
SELECT pool_address, unit_a, unit_b, observed_at::DATE AS snapshot_date, entry_at,
    arg_max(price / entry_price, (observed_at, reserve_id)) AS price_ratio,
    2 * sqrt(price_ratio) / (1 + price_ratio) AS value_vs_holding
FROM readings GROUP BY pool_address, unit_a, unit_b, snapshot_date, entry_at
"""

LIQUIDITY_DEPTH = f"""
WITH {PRICE_CTES}, {UNIT_TOKENS_CTE},
daily AS (
    SELECT *, observed_at::DATE AS day
    FROM pool_reserves WHERE reserve_a IS NOT NULL AND reserve_b IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pool_address, day ORDER BY observed_at DESC, reserve_id DESC) = 1
),
depths AS (
    SELECT unit, day, count(*) AS pools, sum(reserve) AS total_reserve
    FROM (SELECT day, unnest([unit_a, unit_b]) AS unit, unnest([reserve_a, reserve_b]) AS reserve
          FROM daily WHERE reserve_a > 0 AND reserve_b > 0 AND unit_a <> unit_b)
    GROUP BY ALL
)
SELECT unit, day AS snapshot_date, pools, total_reserve,
    total_reserve * (1 / sqrt(0.98) - 1) AS depth_units,
    depth_units / 10 ** decimals * close AS depth_usd
FROM depths LEFT JOIN unit_tokens USING (unit) LEFT JOIN closes USING (feed_id, day)
"""

IMPLIED_TOKEN_PRICES = f"""
WITH RECURSIVE {_POOL_STATE_CTES},
reached(unit, hops, via_pool, price_lovelace) USING KEY (unit) AS (
    SELECT 'lovelace', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL (
        SELECT far, hops + 1, pool_address, price_lovelace * near_reserve / far_reserve
        FROM reached JOIN links ON near = unit
        WHERE far NOT IN (SELECT unit FROM recurring.reached)
        QUALIFY row_number() OVER (PARTITION BY far ORDER BY far_reserve DESC, pool_address) = 1
    )
)
SELECT * FROM reached
"""

TOKEN_MARKET_COMPONENTS = f"""
WITH RECURSIVE {_POOL_STATE_CTES},
reach(unit, other) AS (
    SELECT DISTINCT unit, unit FROM (SELECT unnest([unit_a, unit_b]) AS unit FROM states)
    UNION
    SELECT unit, far FROM reach JOIN links ON near = other
)
SELECT unit, min(other) AS market, count(DISTINCT other) AS market_units,
    count(DISTINCT pool_address) AS market_pools, bool_or(other = 'lovelace') AS reaches_native
FROM reach LEFT JOIN links ON near = other GROUP BY unit
"""

APY_COMPARISON = """
WITH daily AS (
    SELECT *, observed_at::DATE AS snapshot_date FROM lending_rates
    WHERE protocol_name || asset_symbol || pool_name IS NOT NULL AND abs(supply_apy) < 100
    QUALIFY row_number() OVER (PARTITION BY protocol_name, asset_symbol, pool_name, snapshot_date
                               ORDER BY observed_at, rate_id) = 1
)
SELECT asset_symbol, snapshot_date, protocol_name, pool_name, supply_apy,
    CASE WHEN abs(borrow_apy) < 100 THEN borrow_apy - supply_apy END::DECIMAL(20, 8) AS borrow_spread,
    (rank() OVER best_first)::INT AS supply_rank,
    (first(supply_apy) OVER best_first - supply_apy)::DECIMAL(20, 8) AS gap_to_best
FROM daily WINDOW best_first AS (PARTITION BY asset_symbol, snapshot_date ORDER BY supply_apy DESC)
"""

APY_REALIZED_YIELD = """
WITH daily AS (
    SELECT protocol_name, asset_symbol, pool_name, observed_at::DATE AS day,
        arg_min(supply_apy, (observed_at, rate_id)) AS rate,
        dense_rank() OVER (ORDER BY protocol_name, asset_symbol, pool_name) AS pool
    FROM lending_rates
    WHERE protocol_name || pool_name IS NOT NULL AND supply_apy > -1 AND supply_apy < 100
    GROUP BY protocol_name, asset_symbol, pool_name, day
),
days AS (
    SELECT pool, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY pool
)
SELECT protocol_name, asset_symbol, pool_name, min(day) AS first_date, max(day) AS last_date,
    count(*)::INT AS days_held, product((1 + rate) ** (1 / 365)) AS growth_factor,
    growth_factor ** (365 / days_held) - 1 AS realized_apy
FROM days ASOF JOIN daily USING (pool, day) GROUP BY protocol_name, asset_symbol, pool_name
"""
