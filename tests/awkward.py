"""Synthetic input tables covering the edge cases that the schemas allow.

Values are drawn from very small sets so that ties, duplicate keys, nulls, boundary values and key skew
occur frequently.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from random import Random

DEBT = "aa" * 28 + "01"
RECEIPT = "bb" * 28
PLAIN = "cc" * 60
UNITS = [
    "lovelace",
    "lovelace",
    DEBT,
    RECEIPT,
    PLAIN,
    "dd" * 29,
    "ADA",
    "",
    "AB" * 28,
    "u" * 256,
]
ADDRESSES = (
    [f"addr{n}" for n in range(12)]
    + ["addr0"] * 6
    + ["", "Addr1 ", "😀", "￮", "x" * 256]
)
NAMES = [
    "Tarn",
    "Tarn",
    "TARN",
    "Ürv_%",
    "Lend",
    "Tarn ",
    "New",
    "",
    "n" * 255,
    "n" * 256,
    None,
]
SYMBOLS = ["ADA", "ADA", "DEBT", "ada", "dd" * 29, "", "s" * 256, None]
FEEDS = ["coin", "coin", "coin", "peg", "peg", "plain", "flat", "Coin", ""]
TIMES = [
    time(0),
    time(0, 0, 0, 600),
    time(0, 0, 59),
    time(11, 59, 59, 999999),
    time(12),
    time.max,
]
DAYS = [date(2024, 12, 9), date(2024, 12, 11)] + [
    date(2024, 12, 28) + timedelta(n) for n in range(16)
]

PROTOCOLS = [
    (1, "Tarn", "CDP", "Main", "tarn", DEBT),
    (2, "TARN", "DEX", None, "tarn", PLAIN),
    (3, "Lend", "Lending Pool", "Main", "", RECEIPT),
    (5, "Ürv_%", None, "Side", None, DEBT),
    (6, "Idle", "CDP", "Side", "idle", None),
]
TOKENS = [
    (1, "ADA", "Native coin", "lovelace", 6, "coin", None),
    (2, "DEBT", None, DEBT, 0, "peg", "1"),
    (3, "TWIN", "Shares a feed", RECEIPT, 8, "peg", "1.01"),
    (4, "NOUNIT", "Has no unit", None, 2, "plain", "0"),
    (7, "ALIAS", "Shares a unit", DEBT, 3, "coin", None),
    (8, "SILENT", "Never quoted", PLAIN, 1, "silent", "1"),
    (9, "NOFEED", "Has no feed", "ee" * 28, 1, None, "1"),
]
RULES = [
    (1, "price_usd", "coin", "above", "1"),
    (2, "price_usd", "coin", "above", "1"),
    (3, "price_usd", "peg", "below", "0.98"),
    (4, "price_usd", "peg", "ABOVE", "0"),
    (5, "debt", "tarn", "above", "1"),
    (6, "debt", "üRV_%", "below", "2"),
    (7, "debt", "tarn", "below", None),
    (8, "lag", None, "above", "0"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime.combine(choice(DAYS), choice(TIMES), UTC)

    def random_usd_amount() -> str:
        return choice(
            [
                "0",
                "1",
                "1",
                "95",
                "100",
                "-7.5",
                "0.00000001",
                "70000000000000.00000003",
            ]
        )

    def random_price(feed: str) -> str:
        prices = [
            "0",
            "-1",
            "1",
            "1",
            "1.02",
            "1.02000001",
            "0.97",
            "2",
            "2.00000001",
            "0.00000001",
        ]
        return "3" if feed == "flat" else choice(prices)

    def random_rate() -> str | None:
        return choice(
            [
                "0.03",
                "0.03",
                "0.05",
                "0",
                "-0.5",
                "-1",
                "99.99999999",
                "100",
                "-100",
                None,
            ]
        )

    def random_quantity() -> int | None:
        return choice([0, 1, 5, 5, 1_234_567, 10**20 - 1, None])

    def random_snapshot() -> tuple:
        observed_at = random_timestamp()
        address = choice([*ADDRESSES[:4], "Overall", "Overall", "overall", None])
        ids = choice([1, 1, 1, 2, 3, 5, 7]), choice([1, 1, 2, 10, None])
        return (
            *ids,
            observed_at.date(),
            address,
            random_usd_amount(),
            choice(["poll", None]),
            observed_at,
        )

    def random_wallet_key() -> tuple:
        return (
            choice([1, 1, 1, 2, 3, 5, 7]),
            choice([1, 1, 1, 10]),
            choice(DAYS),
            choice(ADDRESSES),
        )

    def random_reserves() -> tuple:
        pool_id = rng.randrange(30)
        unit_pair = Random(pool_id).choices(
            UNITS[:5] + [f"link{n}" for n in range(14)], k=2
        )
        return (
            1,
            f"pool{pool_id}",
            *choice([unit_pair, unit_pair[::-1]]),
            random_quantity(),
            random_quantity(),
            random_timestamp(),
        )

    def simulate_ingestion(
        rows: list[tuple], with_duplicates: bool = False
    ) -> list[tuple]:
        rng.shuffle(rows)
        rows_with_ids = [(2**40 + 3 * index, *row) for index, row in enumerate(rows)]
        return rows_with_ids + (
            rows_with_ids[::9] + rows_with_ids[:1] * 40 if with_duplicates else []
        )

    balances = [
        "0",
        "1",
        "5",
        "5",
        "-6",
        "250.5",
        "999999999999.99999999",
        "999999999999.99999998",
    ]
    wallet_keys = sorted({random_wallet_key() for _ in range(1200)})
    observations = [
        (choice(NAMES), choice(["DEX", "CDP", None, "g" * 256]), choice(SYMBOLS))
        + (
            choice([*ADDRESSES[:3], "Overall", "x" * 256, None]),
            choice([random_usd_amount()] * 9 + [None]),
        )
        + (choice(["poll", None]), random_timestamp())
        for _ in range(1500)
    ]
    rates = [
        (
            choice(NAMES),
            choice(SYMBOLS),
            choice(["A", "A", "B", "", "p" * 246, "p" * 247, None]),
        )
        + (random_rate(), random_rate(), random_timestamp())
        for _ in range(1500)
    ]
    readings = [
        (
            choice(NAMES[:6]),
            choice(["debt", "lag"]),
            choice([0, 1, 2, 3]),
            random_timestamp(),
        )
        for _ in range(500)
    ]
    holdings = [
        (choice(ADDRESSES), choice(UNITS), random_quantity(), random_timestamp())
        for _ in range(800)
    ]
    feeds = [choice(FEEDS) for _ in range(900)]
    return {
        "protocols": PROTOCOLS,
        "tokens": TOKENS,
        "alert_rules": RULES,
        "api_responses": simulate_ingestion(
            _generate_responses(rng), with_duplicates=True
        ),
        "price_ticks": simulate_ingestion(
            [(feed, random_price(feed), random_timestamp()) for feed in feeds]
        ),
        "tvl_snapshots": simulate_ingestion([random_snapshot() for _ in range(400)]),
        "wallet_snapshots": simulate_ingestion(
            [(*key, choice(balances), None) for key in wallet_keys]
        ),
        "risk_readings": simulate_ingestion(readings),
        "tvl_observations": simulate_ingestion(observations, with_duplicates=True),
        "lending_rates": simulate_ingestion(rates, with_duplicates=True),
        "address_holdings": simulate_ingestion(holdings, with_duplicates=True),
        "pool_reserves": simulate_ingestion(
            [random_reserves() for _ in range(600)], with_duplicates=True
        ),
    }


def _generate_responses(rng: Random) -> list[tuple]:
    choice = rng.choice

    def random_entries(make_entry, size_bound: int) -> list:
        malformed_entries = [None, 5, "text", [], {}]
        return [
            make_entry() if rng.random() < 0.9 else choice(malformed_entries)
            for _ in range(choice(range(size_bound)))
        ]

    def random_quantity() -> object:
        return choice(
            [
                "5",
                "5",
                "007",
                "0",
                "1234567",
                "9" * 20,
                "9" * 21,
                "5\n",
                "-3",
                "",
                5,
                None,
            ]
        )

    def make_prices_body() -> str:
        valid_quotes = [
            '{"usd":0.456789125}',
            '{"usd": 2.5e-5}',
            '{"usd":0}',
            '{"usd":1.0}',
            '{"usd":3}',
        ]
        invalid_quotes = [
            '{"usd":1e12}',
            '{"usd":"1"}',
            '{"usd":null}',
            '{"eur":1}',
            "7",
            "null",
        ]
        feeds = rng.sample(sorted(set(FEEDS)), 5)
        return (
            "{"
            + ",".join(
                f'"{feed}":{choice(valid_quotes * 4 + invalid_quotes)}'
                for feed in feeds
            )
            + "}"
        )

    def make_holders_body() -> str:
        return json.dumps(
            random_entries(
                lambda: {
                    "address": choice([*ADDRESSES, None]),
                    "quantity": random_quantity(),
                },
                25,
            )
        )

    def make_utxos_body() -> str:
        def random_amount() -> dict:
            return {"unit": choice([*UNITS, None]), "quantity": random_quantity()}

        return json.dumps(
            random_entries(lambda: {"amount": random_entries(random_amount, 5)}, 4)
        )

    def make_pools_body() -> str:
        return json.dumps(
            {
                "data": random_entries(
                    lambda: {"poolAddress": choice([*ADDRESSES, None])}, 9
                )
            }
        )

    def make_tvl_body() -> str:
        return choice(
            ["12", " 1.5e3\n", "0.123456785", "-4", "1e30", "12345678901234567890123.5"]
        )

    requests = [
        ("prices", currency, 1, make_prices_body) for currency in ("usd", "usd", "eur")
    ]
    requests += [
        ("holders", unit, page, make_holders_body)
        for unit in UNITS[2:5]
        for page in (1, 1, 2, 3)
    ]
    requests += [
        ("utxos", address, page, make_utxos_body)
        for address in ADDRESSES[6:]
        for page in (1, 2)
    ]
    requests += [
        ("pools", name, choice([1, 2]), make_pools_body)
        for name in ("TARN", "TARN", "Tarn", "tarn")
    ]
    requests += [
        ("protocol_tvl", slug, 1, make_tvl_body)
        for slug in ("tarn", "idle", "", "unknown")
    ]
    requests += [("weather", "usd", 1, make_prices_body)]
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "<html>",
        '{"error":"busy"}',
        '"busy"',
        "[",
        "[] []",
        "1 2",
    ]

    rows = []
    for run_day in DAYS[-6:-2]:
        for run_time in TIMES[::2]:
            for source, key, page, make_body in requests:
                for _ in range(choice([0, 1, 1, 1, 1, 2])):
                    body = (
                        make_body() if rng.random() < 0.85 else choice(malformed_bodies)
                    )
                    status = choice([200] * 12 + [429, 504, 500])
                    rows.append(
                        (
                            source,
                            key,
                            page,
                            datetime.combine(run_day, run_time, UTC),
                            status,
                            body,
                        )
                    )
    return rows
