from __future__ import annotations

from datetime import timedelta

import pytest

from tests.builders import at, day, create_df, collect_sorted_rows, add_row_ids
from tests.comparison import plan_of
from tidebook.plans.inputs import LoadInputs
from tidebook.plans.risk import backfill_risk_metrics
from tidebook.risk import exposure, metrics, score
from tidebook.session import overridden
from tidebook.sources.inputs import read_inputs
from tidebook.warehouse import schema
from tidebook.warehouse.history import read_enriched_facts

AS_OF = at("2025-07-10 12:00")


def make_tvl_df(spark, rows):
    """Build TVL snapshots from (protocol ID, day of July, address, USD value) tuples."""
    snapshot_rows = [
        (p, 1, f"2025-07-{d:02}", address, usd, None, AS_OF)
        for p, d, address, usd in rows
    ]
    return create_df(spark, "tvl_snapshots", add_row_ids(snapshot_rows))


def wallet_rows(spark, rows):
    """Build wallet snapshots from (protocol ID, day of July, wallet, USD balance) tuples."""
    snapshot_rows = [
        (p, 1, f"2025-07-{d:02}", str(wallet), round(usd, 8))
        for p, d, wallet, usd in rows
    ]
    return create_df(spark, "wallet_snapshots", add_row_ids(snapshot_rows))


def test_volatility_uses_seven_day_window_ending_on_as_of_date(spark):
    tvl_by_day = {3: 9999, 4: 100, 7: 200, 10: 300, 11: 400}
    snapshots_df = make_tvl_df(
        spark, [*((1, d, "a", usd) for d, usd in tvl_by_day.items()), (2, 10, "a", 5)]
    )
    assert collect_sorted_rows(metrics.compute_volatility(snapshots_df, AS_OF)) == [
        (1, 100),
        (2, 0),
    ]


def test_daily_grain_volatility_ignores_differences_between_positions(spark):
    snapshots_df = make_tvl_df(
        spark, [(1, d, a, usd) for d in (9, 10) for a, usd in (("a", 100), ("b", 300))]
    )
    assert collect_sorted_rows(metrics.compute_volatility(snapshots_df, AS_OF)) == [
        (1, pytest.approx(115.47005384))
    ]
    assert collect_sorted_rows(
        metrics.compute_volatility(snapshots_df, AS_OF, grain="daily")
    ) == [(1, 0)]


def test_whale_concentration(spark):
    rows = [(1, 10, n, n) for n in range(1, 13)]
    rows += [(2, d, n, 100_000 / n) for d in (9, 10) for n in range(1, 11)]
    rows += [(3, 10, n, 1) for n in range(10)] + [(3, 10, "short", -10)]
    rows += [(4, 10, "a", 0), (5, 10, "a", 1), (5, 10, "b", -2), (5, 11, "future", 50)]

    def collect_percentages(scope):
        result_df = metrics.compute_concentration(
            wallet_rows(spark, rows), AS_OF, scope=scope
        )
        return [
            value
            for _, value in collect_sorted_rows(
                result_df, "protocol_id", "whale_concentration_pct"
            )
        ]

    assert collect_percentages("history") == pytest.approx(
        [96.15384615, 77.95691641, 1000, 0, 0]
    )
    assert collect_percentages("latest") == pytest.approx(
        [96.15384615, 100, 1000, 0, 0]
    )


def test_backfill_inserts_only_missing_metrics_and_quarantines_out_of_range_values(
    spark, warehouse
):
    def run_backfill(*rows):
        inputs = LoadInputs.from_frames(
            protocols=create_df(spark, "protocols", [(1, "Tarn")]),
            tvl_snapshots=make_tvl_df(spark, rows),
            wallet_snapshots=wallet_rows(spark, []),
        )
        backfill_risk_metrics(inputs, warehouse, facts_from="inputs")

    run_backfill((1, 1, "a", 7))
    run_backfill((1, 1, "a", 1), (1, 1, "b", 3), (1, 2, "a", 2), (1, 3, "a", 10**14))

    volatility_df = read_enriched_facts(warehouse, schema.FACT_RISK).filter(
        "metric_name = 'tvl_volatility'"
    )
    assert collect_sorted_rows(volatility_df, "time_id", "metric_value") == [
        (20250701, 0),
        (20250702, 1),
    ]
    assert warehouse.read("quarantine").count() == 1


def collect_scores_until(spark, last_day):
    days = range(1, last_day + 1)
    observations = [
        (f"2025-07-{d:02}", name, is_risky)
        for d in days
        for name, is_risky in (("Calm", 0), ("Wild", 1))
    ]
    balances = [(p, d, n, n ** (p**2)) for d in days for p in (1, 2) for n in range(9)]
    rates = [
        (name, None, "pool", 0, 0.125 + is_risky / 2, time)
        for time, name, is_risky in observations
    ]
    audits = [
        (name.upper(), "audit_score", 90 - 60 * is_risky, time)
        for time, name, is_risky in observations
    ]
    indicators_df = score.compute_risk_indicators(
        create_df(
            spark, "protocols", [(1, "Calm"), (2, "Wild"), (3, "Gone"), (4, "Unheard")]
        ),
        make_tvl_df(
            spark,
            [row for d in days for row in ((1, d, "a", 1000), (2, d, "a", 9000 // d))],
        ),
        wallet_rows(spark, [(3, 1, 0, 1), *balances]),
        create_df(spark, "lending_rates", add_row_ids(rates)),
        create_df(spark, "risk_readings", add_row_ids(audits)),
    )
    return {
        (row.protocol_name, row.snapshot_date): row
        for row in score.compute_risk_scores(indicators_df).collect()
    }


def test_score_ranks_riskier_protocol_first_without_lookahead_bias(spark):
    scores = collect_scores_until(spark, 10)
    earlier_scores = collect_scores_until(spark, 5)
    low_risk, high_risk = (scores[name, day("2025-07-10")] for name in ("Calm", "Wild"))
    assert all(
        high_risk[f"{pillar}_risk"] > low_risk[f"{pillar}_risk"]
        for pillar in score.PILLAR_WEIGHTS
    )
    assert (high_risk.risk_rank, low_risk.risk_rank, high_risk.coverage) == (1, 2, 1)
    assert all(0 <= row.risk_score <= 100 for row in scores.values())
    assert earlier_scores == {key: scores[key] for key in earlier_scores}

    inactive_score_dates = sorted(
        d for name, d in scores if name in ("Gone", "Unheard")
    )
    assert inactive_score_dates == [
        day("2025-07-01") + timedelta(days=n) for n in range(score.GRACE_DAYS + 1)
    ]


def test_value_at_risk_pushes_down_lookback_filter_to_tick_scan(spark, sample_dir):
    tables = read_inputs(spark, sample_dir, "tvl_snapshots", "tokens", "price_ticks")
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            exposure.compute_value_at_risk(*tables, day("2025-01-10"), history_days=5)
        )
    assert "GreaterThanOrEqual(observed_at," in plan and "LessThan(observed_at," in plan
