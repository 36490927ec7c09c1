"""Reference DuckDB SQL for this package's queries, written against the input tables.

Tests compare each query's output with its reference SQL. No job runs this SQL.
"""

from tidebook.quality.sql import PRICE_OUTLIER_TICKS
from tidebook.sources.sql import DECODED_CTES, UNIT_TOKENS_CTE

# quantity / 10^decimals * price_usd, rounded half up to 8 decimal places using integer arithmetic.
USD_VALUE_EXPR = """(
    sign(price_usd) * (
        (2 * quantity::HUGEINT * abs(price_usd * 100000000)::HUGEINT + (10 ** decimals)::HUGEINT)
        // (2 * (10 ** decimals)::HUGEINT))
)::DECIMAL(30, 0) * 0.00000001"""

# Per-run rows for every load, before deduplicating to the first run of each day.
RUN_CTES = f"""
{DECODED_CTES}, {UNIT_TOKENS_CTE},
unit_quotes AS (
    SELECT unit, fetched_at, decimals, price_usd FROM quotes JOIN unit_tokens USING (feed_id)
),
members AS (
    SELECT protocol_name, protocol_segment, marker_unit, fetched_at, address
    FROM protocols JOIN listings ON unit = marker_unit
    WHERE protocol_segment IN ('CDP', 'Lending Pool')
    UNION
    SELECT protocol_name, protocol_segment, marker_unit, fetched_at, address
    FROM protocols JOIN pool_entries USING (protocol_name) WHERE protocol_segment = 'DEX'
),
held AS (
    SELECT * FROM members JOIN amounts USING (address, fetched_at)
    WHERE protocol_segment <> 'CDP' OR unit <> marker_unit
),
position_runs AS (
    SELECT protocol_name, protocol_segment, address, unit,
        price_usd IS NOT NULL AND (protocol_segment <> 'CDP' OR unit = 'lovelace') AS priced,
        CASE WHEN priced THEN {USD_VALUE_EXPR} WHEN unit = 'lovelace' THEN 0
             ELSE quantity::DECIMAL(38, 8) END::DECIMAL(38, 8) AS tvl_usd,
        'Blockfrost/CoinGecko' AS data_source, fetched_at AS observed_at
    FROM (SELECT protocol_name, protocol_segment, fetched_at, address, unit, sum(quantity) AS quantity
          FROM held GROUP BY ALL)
    LEFT JOIN unit_quotes USING (unit, fetched_at)
),
overall_runs AS (
    SELECT protocol_name, 'Overall' AS address, tvl_usd, 'DefiLlama' AS data_source,
        fetched_at AS observed_at
    FROM protocols JOIN vendor_totals USING (tvl_slug) WHERE tvl_slug <> ''
    UNION ALL
    SELECT protocol_name, 'Overall', 0, 'Manual',
        unnest((SELECT list(DISTINCT fetched_at) FROM judged WHERE source_name = 'protocol_tvl'))
    FROM protocols WHERE coalesce(tvl_slug, '') = ''
),
ranked_holders AS (
    SELECT *, row_number() OVER (PARTITION BY unit, fetched_at ORDER BY quantity DESC, address)::INT
        AS holder_rank
    FROM (SELECT * FROM listings WHERE quantity IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY unit, fetched_at, address ORDER BY page, position) = 1)
),
wallet_runs AS (
    SELECT protocol_name, fetched_at AS observed_at, holder_rank, address AS wallet_address, unit,
        coalesce({USD_VALUE_EXPR}, 0)::DECIMAL(38, 8) AS balance_usd
    FROM ranked_holders LEFT JOIN unit_quotes USING (unit, fetched_at)
    JOIN protocols ON marker_unit = unit WHERE holder_rank <= 10
)"""

STORED_POSITIONS = f"""
WITH {RUN_CTES}
SELECT protocol_name, observed_at::DATE AS snapshot_date, address, unit, tvl_usd, priced,
    observed_at, data_source
FROM (SELECT * FROM position_runs WHERE length(address) <= 255 AND length(unit) <= 255
      QUALIFY observed_at = min(observed_at)
          OVER (PARTITION BY protocol_name, observed_at::DATE, address, unit))
"""

CDP_TVL_LOAD = f"{STORED_POSITIONS} WHERE protocol_segment = 'CDP'"

DEX_POOL_TVL_LOAD = f"{STORED_POSITIONS} WHERE protocol_segment = 'DEX'"

LENDING_POOL_TVL_LOAD = f"{STORED_POSITIONS} WHERE protocol_segment = 'Lending Pool'"

OVERALL_TVL_LOAD = f"""
WITH {RUN_CTES}
SELECT protocol_name, observed_at::DATE AS snapshot_date, address, tvl_usd, observed_at, data_source
FROM overall_runs
QUALIFY observed_at = min(observed_at) OVER (PARTITION BY protocol_name, snapshot_date)
"""

TOKEN_PRICE_LOAD = f"""
WITH {DECODED_CTES}
SELECT asset_symbol, fetched_at::DATE AS price_date, arg_max(price_usd, fetched_at) AS price_usd,
    max(fetched_at) AS observed_at, 'CoinGecko' AS data_source
FROM quotes JOIN tokens USING (feed_id) GROUP BY ALL
"""

APY_SNAPSHOT_LOAD = """
SELECT protocol_name, asset_symbol, observed_at::DATE AS snapshot_date, label AS pool_name,
    rate::DECIMAL(10, 8) AS apy_value, observed_at, 'Estimated' AS data_source
FROM (SELECT *, pool_name || ' - Supply' AS label, supply_apy AS rate FROM lending_rates
      UNION ALL
      SELECT *, pool_name || ' - Borrow', borrow_apy FROM lending_rates)
WHERE abs(rate) < 100 AND length(protocol_name) <= 255 AND length(label) <= 255
  AND coalesce(length(asset_symbol), 0) <= 255
QUALIFY row_number() OVER (
    PARTITION BY protocol_name, asset_symbol, snapshot_date, label ORDER BY observed_at, rate_id) = 1
"""

TOP_WALLETS_LOAD = f"""
WITH {RUN_CTES}
SELECT protocol_name, observed_at::DATE AS snapshot_date, wallet_address, unit,
    w.balance_usd::DECIMAL(20, 8) AS balance_usd, observed_at
FROM wallet_runs w WHERE abs(w.balance_usd) < 1000000000000 AND length(wallet_address) <= 255
QUALIFY observed_at = min(observed_at)
    OVER (PARTITION BY protocol_name, snapshot_date, wallet_address)
"""

# Both metrics for every protocol and each date in `days`, computed directly from unaggregated rows.
_RISK_METRIC_CTES = """
grid AS (SELECT protocol_id, protocol_name, unnest((SELECT list(day) FROM days)) AS day FROM protocols),
volatility AS (
    SELECT protocol_id, day, stddev_samp(tvl_usd) AS value
    FROM grid JOIN tvl_snapshots USING (protocol_id)
    WHERE snapshot_date BETWEEN day - 6 AND day GROUP BY ALL
),
whales AS (
    SELECT protocol_id, day, sum(balance_usd) AS total, list_sum(max(balance_usd, 10)) AS top
    FROM grid JOIN wallet_snapshots USING (protocol_id) WHERE snapshot_date <= day GROUP BY ALL
),
metrics AS (
    SELECT protocol_name, day AS snapshot_date, coalesce(value, 0) AS tvl_volatility,
        CASE WHEN total >= 0 THEN top / if(total = 0, 1, total) * 100 ELSE 0 END
            AS whale_concentration_pct
    FROM grid LEFT JOIN volatility USING (protocol_id, day) LEFT JOIN whales USING (protocol_id, day)
)"""

RISK_METRICS_LOAD = f"""
WITH days AS (SELECT DATE '2025-01-10' AS day), {_RISK_METRIC_CTES}
SELECT protocol_name, snapshot_date, metric_name, round(value, 8) AS metric_value,
    'Internal Calculation' AS data_source
FROM metrics UNPIVOT (value FOR metric_name IN (tvl_volatility, whale_concentration_pct))
WHERE abs(value) < 1e12
"""

RISK_METRICS_BACKFILL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT snapshot_date FROM tvl_snapshots UNION SELECT snapshot_date FROM wallet_snapshots)
), {_RISK_METRIC_CTES}
SELECT * FROM metrics
"""

WAREHOUSE_REFRESH = f"""
WITH tvl AS (
    SELECT protocol_name, snapshot_date, tvl_usd FROM ({STORED_POSITIONS})
    UNION ALL SELECT protocol_name, snapshot_date, tvl_usd FROM ({OVERALL_TVL_LOAD})
),
too_volatile AS (
    SELECT protocol_name FROM tvl WHERE snapshot_date BETWEEN '2025-01-04' AND '2025-01-10'
    GROUP BY ALL HAVING stddev_samp(tvl_usd) >= 1e12
),
facts AS (
    SELECT 'fact_tvl' AS table_name, snapshot_date, tvl_usd AS value FROM tvl
    UNION ALL SELECT 'fact_price', price_date, price_usd FROM ({TOKEN_PRICE_LOAD})
    UNION ALL SELECT 'fact_apy', snapshot_date, apy_value FROM ({APY_SNAPSHOT_LOAD})
    UNION ALL SELECT 'fact_wallet', snapshot_date, balance_usd FROM ({TOP_WALLETS_LOAD})
    UNION ALL SELECT 'fact_risk', DATE '2025-01-10', NULL FROM protocols
    UNION ALL SELECT 'fact_risk', DATE '2025-01-10', NULL
        FROM protocols ANTI JOIN too_volatile USING (protocol_name)
)
SELECT table_name, snapshot_date, count(*) AS row_count, sum(value) AS value_total,
    0::BIGINT AS orphan_rows
FROM facts GROUP BY ALL
"""

ONBOARDING_CANDIDATES = f"""
SELECT unit,
    CASE WHEN unit = 'lovelace' THEN 'native'
         WHEN regexp_full_match(unit, '([0-9a-f][0-9a-f]){{28,60}}') THEN 'token' ELSE 'invalid' END AS kind,
    count(DISTINCT protocol_name) AS protocols, count(DISTINCT (protocol_name, address)) AS holders,
    count(*) AS facts, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
FROM ({STORED_POSITIONS}) ANTI JOIN tokens USING (unit) GROUP BY unit
"""

TVL_FIRST_WINS_MERGE = """
WITH history AS (
    SELECT * FROM tvl_snapshots LEFT JOIN protocols USING (protocol_id) LEFT JOIN tokens USING (asset_id)
),
incoming AS (
    SELECT *, observed_at::DATE AS snapshot_date FROM tvl_observations
    WHERE protocol_name IS NOT NULL AND tvl_usd IS NOT NULL
      AND greatest(length(protocol_name), length(protocol_segment), length(asset_symbol),
                   length(address), length(data_source)) <= 255
    QUALIFY row_number() OVER (PARTITION BY protocol_name, asset_symbol, snapshot_date, address
                               ORDER BY observed_at, observation_id) = 1
)
SELECT snapshot_id, NULL::BIGINT AS observation_id, protocol_name, asset_symbol, snapshot_date,
    address, tvl_usd, observed_at
FROM history
UNION ALL
SELECT NULL, observation_id, protocol_name, asset_symbol, snapshot_date, address, tvl_usd, observed_at
FROM incoming i ANTI JOIN history h
    ON h.protocol_name = i.protocol_name AND h.snapshot_date = i.snapshot_date
    AND h.address IS NOT DISTINCT FROM i.address
    AND h.asset_symbol IS NOT DISTINCT FROM i.asset_symbol
    AND (h.asset_id IS NULL OR h.asset_symbol IS NOT NULL)
"""

TVL_BULK_MERGE = f"""
SELECT protocol_name, snapshot_date, count(snapshot_id) AS rows_stored, count(observation_id) AS rows_added,
    sum(tvl_usd) FILTER (observation_id IS NOT NULL) AS added_usd
FROM ({TVL_FIRST_WINS_MERGE}) GROUP BY ALL
"""

POOL_ADDRESS_REGISTRY = f"""
WITH {DECODED_CTES}
SELECT protocol_name, coalesce(position, 0) AS position, address, fetched_at
FROM protocols
LEFT JOIN (SELECT protocol_name, max(fetched_at) AS fetched_at FROM pool_lists GROUP BY ALL)
    USING (protocol_name)
LEFT JOIN pool_entries USING (protocol_name, fetched_at)
"""

RAW_PRICE_APPEND = f"""
WITH {DECODED_CTES}
SELECT feed_id, fetched_at AS observed_at, price_usd FROM quotes SEMI JOIN tokens USING (feed_id)
"""

HOLDER_UTXO_JOIN = f"""
WITH {RUN_CTES}
SELECT address, fetched_at, page, protocol_name, utxo_position, amount_position, unit, quantity
FROM held WHERE protocol_segment = 'CDP'
"""

COLLATERAL_USD_VALUE = f"""
WITH {RUN_CTES}
SELECT protocol_name, address, unit, price_usd IS NOT NULL AS priced,
    coalesce({USD_VALUE_EXPR}, 0)::DECIMAL(38, 8) AS tvl_usd, 'Blockfrost/CoinGecko' AS data_source,
    fetched_at AS observed_at
FROM (SELECT protocol_name, fetched_at, address, unit, sum(quantity) AS quantity
      FROM held WHERE protocol_segment = 'CDP' GROUP BY ALL)
LEFT JOIN unit_quotes USING (unit, fetched_at) WHERE priced OR unit = 'lovelace'
"""

PROTOCOL_TVL_FALLBACK = f"WITH {RUN_CTES} SELECT * FROM overall_runs"

TVL_FEED_UNION = f"""
WITH {RUN_CTES}
SELECT * EXCLUDE (protocol_segment) FROM position_runs UNION ALL BY NAME SELECT * FROM overall_runs
"""

TOP_WALLETS = f"WITH {RUN_CTES} SELECT * FROM wallet_runs"

STORED_POOL_TVL_LOAD = f"""
WITH {RUN_CTES},
stored AS (
    SELECT protocol_name, snapshot_date, address, unit FROM ({DEX_POOL_TVL_LOAD})
    UNION SELECT protocol_name, snapshot_date, address, unit
    FROM tvl_snapshots JOIN protocols USING (protocol_id) LEFT JOIN unit_tokens USING (asset_id)
    WHERE protocol_segment = 'DEX'
),
gaps AS (
    SELECT protocol_name, fetched_at, fetched_at::DATE AS snapshot_date, address, unit,
        sum(quantity) AS quantity
    FROM amounts JOIN (SELECT DISTINCT protocol_name, address FROM stored) USING (address)
    ANTI JOIN pool_lists USING (protocol_name, fetched_at)
    WHERE address <> 'Overall' AND length(address) <= 255 AND length(unit) <= 255 GROUP BY ALL
)
SELECT protocol_name, snapshot_date, address, unit,
    coalesce({USD_VALUE_EXPR}, if(unit = 'lovelace', 0, quantity::DECIMAL(38, 8)))::DECIMAL(38, 8) AS tvl_usd,
    price_usd IS NOT NULL AS priced, fetched_at AS observed_at
FROM gaps ANTI JOIN stored USING (protocol_name, snapshot_date, address, unit)
LEFT JOIN unit_quotes USING (unit, fetched_at)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY protocol_name, snapshot_date, address, unit)
"""

UNPRICED_TVL_RESTATEMENT = f"""
WITH {RUN_CTES},
sound_ticks AS (
    FROM price_ticks ANTI JOIN ({PRICE_OUTLIER_TICKS}) USING (tick_id)
    QUALIFY tick_id = max(tick_id) OVER (PARTITION BY feed_id, observed_at)
),
unpriced AS (
    SELECT protocol_name, snapshot_date, address, unit, tvl_usd AS previous_usd, observed_at, quantity,
        decimals, feed_id
    FROM ({STORED_POSITIONS})
    JOIN (SELECT address, unit, fetched_at AS observed_at, sum(quantity) AS quantity
          FROM amounts GROUP BY ALL) USING (address, unit, observed_at)
    LEFT JOIN unit_tokens USING (unit) WHERE NOT priced
)
SELECT protocol_name, snapshot_date, address, unit, previous_usd,
    coalesce({USD_VALUE_EXPR}, previous_usd)::DECIMAL(38, 8) AS tvl_usd, tick_id IS NOT NULL AS priced, tick_id
FROM unpriced ASOF LEFT JOIN sound_ticks USING (feed_id, observed_at)
"""


def resolve_token_symbols_sql(table: str) -> str:
    """Build a subquery over `table` that replaces units in `asset_symbol` with their token symbols."""
    return f"""(SELECT r.* REPLACE (coalesce(t.asset_symbol, r.asset_symbol) AS asset_symbol)
                FROM {table} r LEFT JOIN unit_tokens t ON t.unit = r.asset_symbol)"""


def _incoming_facts_sql(pass_number: int, time_filter: str) -> str:
    """Build the SQL for one scheduled run's incoming facts, using input rows that match `time_filter`."""
    loads_sql = f"""
    SELECT 'fact_tvl' AS table_name, 1 AS job, protocol_name, asset_symbol, observed_at::DATE AS snapshot_date,
        address AS name, arg_min(tvl_usd, (observed_at, observation_id)) AS value
    FROM {resolve_token_symbols_sql("tvl_observations")}
    WHERE observed_at {time_filter} AND protocol_name IS NOT NULL AND tvl_usd IS NOT NULL
      AND greatest(length(protocol_name), length(protocol_segment), length(asset_symbol),
                   length(address), length(data_source)) <= 255 GROUP BY ALL
    UNION ALL SELECT 'fact_tvl', 2, protocol_name,
        coalesce(asset_symbol, if(unit IN (SELECT asset_symbol FROM tokens), 'unit:' || unit, unit)),
        snapshot_date, address, tvl_usd
        FROM ({STORED_POSITIONS}) LEFT JOIN unit_tokens USING (unit)
    UNION ALL SELECT 'fact_tvl', 2, protocol_name, NULL, snapshot_date, address, tvl_usd FROM ({OVERALL_TVL_LOAD})
    UNION ALL SELECT 'fact_price', 2, NULL, asset_symbol, price_date, NULL, price_usd FROM ({TOKEN_PRICE_LOAD})
    UNION ALL SELECT 'fact_apy', 2, protocol_name, asset_symbol, snapshot_date, pool_name, apy_value
        FROM ({APY_SNAPSHOT_LOAD.replace("lending_rates", resolve_token_symbols_sql("lending_rates"))})
    UNION ALL SELECT 'fact_wallet', 2, protocol_name, unit, snapshot_date, wallet_address, balance_usd
        FROM ({TOP_WALLETS_LOAD})"""
    for table, time_col in (
        ("api_responses", "fetched_at"),
        ("lending_rates", "observed_at"),
    ):
        loads_sql = loads_sql.replace(
            table, f"(FROM {table} WHERE {time_col} {time_filter})"
        )
    return f"SELECT {pass_number} AS offered_in, * FROM ({loads_sql})"


SCHEDULED_INCREMENTAL_LOAD = f"""
WITH {UNIT_TOKENS_CTE},
passes(pass_number, as_of, first_kept) AS (
    VALUES (1, DATE '2025-01-06', DATE '0001-01-01'), (2, DATE '2025-01-13', DATE '2024-12-14')
),
offered AS (
    {_incoming_facts_sql(1, "< '2025-01-06 12:00'")} UNION ALL {_incoming_facts_sql(2, ">= '2025-01-01 12:00'")}
),
stored AS (
    FROM offered JOIN passes ON offered_in <= pass_number AND snapshot_date >= first_kept
    QUALIFY row_number() OVER (
        PARTITION BY pass_number, table_name, protocol_name, asset_symbol, snapshot_date, name
        ORDER BY if(table_name = 'fact_price', -offered_in, offered_in), job) = 1
),
too_volatile AS (
    SELECT pass_number, protocol_name FROM stored
    WHERE table_name = 'fact_tvl' AND snapshot_date BETWEEN as_of - 6 AND as_of
    GROUP BY ALL HAVING stddev_samp(value) >= 1e12
),
facts AS (
    SELECT pass_number, table_name, snapshot_date, value FROM stored
    UNION ALL SELECT unnest(range(pass_number, 3))::INT, 'fact_risk', as_of, NULL FROM passes, protocols
    UNION ALL SELECT unnest(range(pass_number, 3))::INT, 'fact_risk', as_of, NULL
        FROM (FROM passes, protocols) ANTI JOIN too_volatile USING (pass_number, protocol_name)
)
SELECT * EXCLUDE (value), count(*) AS row_count, sum(value) AS value_total FROM facts GROUP BY ALL
"""
