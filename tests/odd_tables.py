"""Generate a full set of synthetic input tables with a high rate of edge cases.

Timestamps and IDs are sampled from small pools, so ties, exact matches and near misses are frequent. Keys are
skewed: one account owns a third of the subscriptions, and one subscription has a third of the change events.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ebbtide.sources.exports import HEADER
from ebbtide.sources.schemas import SCHEMAS
from tests.rows import make_arrow_table, at

HOT_ACCOUNT, HOT_SUBSCRIPTION = 7, 5
ACCOUNT_IDS = [-(2**63), -3, 0, *range(1, 60), 2**40, 2**63 - 1]
PLANS = [
    (1, "Starter", "monthly", "10.00"),
    (2, "Starter", "monthly", "12.50"),
    (3, "Starter", "annual", "9.99"),
    (4, "Growth", "monthly", "0.00"),
    (5, "Enterprise", "annual", None),
    (2**35, "growth ", "monthly", "99999999.99"),
]
ACCOUNT_NAMES = [
    "Northwind Trading Inc.",
    "NORTHWIND  trading",
    "northwind-tradings, LLC",
    "Northwind Tradinq",
    "orthwind Trading co co",
    "Müller & Söhne Bäckerei GmbH",
    "MÜller & Söhne Bäckerei",
    "Rocket \U0001f680 Shipping Ltd",
    "Rocket \U0001f681 Shipping",
    "Rocket Shipping inc\u2028",
    'Quote " comma, back\\slash\r\nand break\r',
    " padded ",
    "Contests",
    "e2e-TEST demo",
    "Sandbox",
    "Iraqair",
    "ＴＥＳＴ",
    "teſt",
    "N/A",
    "NULL",
    "Inc",
    "",
]
BASE_DATES = [
    "1969-12-31",
    "2023-11-01",
    "2024-10-01",
    "2025-06-30",
    "2025-07-01",
    "2025-09-09",
    "2025-12-01",
    "2026-01-01",
]
BASE_DATES += [
    "2026-02-01",
    "2026-02-28",
    "2026-03-01",
    "2026-04-10",
    "2026-06-01",
    "2026-06-15T12:00",
    "2026-07-01",
]
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
TIME_OFFSETS = [
    0 * TICK,
    0 * TICK,
    0 * TICK,
    TICK,
    -TICK,
    HOUR,
    HOUR + TICK,
    timedelta(seconds=1),
    timedelta(days=1),
]
EXPORT_LINES = [
    HEADER,
    HEADER.upper(),
    None,
    "",
    "1,2,3,active,2025-03-04 10:02:08.83576+05:30,",
    "007,2,3,paused,1900-01-01 00:00:00-15:59,2999-12-31 23:59:59.999999+15",
    "1,2,3,active,2025-02-29 00:00:00+00,",
    "1,2,3,active,2024-02-29 00:00:00+00,\n",
    "1,2,-3,active,2025-03-01 00:00:00-08,",
    "1,2,3,Active,2025-03-01 00:00:00-08,",
    "1,2,3,active,2025-03-01 00:00:00-08,,",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(choice(BASE_DATES)) + choice(TIME_OFFSETS)

    def make_account(account_id):
        name = (
            choice([choice(ACCOUNT_NAMES), f"Company {account_id}"])
            if account_id != HOT_ACCOUNT
            else ACCOUNT_NAMES[0]
        )
        tier = choice(["starter", " Growth ", "ENTERPRISE", "\tgrowth", "", None])
        parent_id = choice(
            [None, None, account_id, 404, choice(ACCOUNT_IDS), choice(ACCOUNT_IDS)]
        )
        return (
            account_id,
            name,
            choice([random_timestamp(), random_timestamp(), None]),
            tier,
            parent_id,
            choice([None, False, False, True]),
        )

    def make_subscription(subscription_id):
        account_id = choice(
            [
                HOT_ACCOUNT,
                choice(ACCOUNT_IDS[:-5]),
                choice([404, *ACCOUNT_IDS[-2:], *ACCOUNT_IDS[:40]]),
            ]
        )
        status = choice(["active", "paused", *["cancelled"] * 5, "Cancelled"])
        start, end = sorted(
            [random_timestamp(), random_timestamp()], reverse=rng.random() < 0.1
        )
        return (
            subscription_id,
            account_id,
            choice([*PLANS, (99,)])[0],
            status,
            start,
            choice([end, end, end, end, start, None]),
        )

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.05 else value for value in row)

    def duplicate_and_shuffle(rows):
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_change_log(keys, make_row, current_rows):
        changes = []
        for change_id, key in enumerate(keys, start=-20):
            current_rows[key] = choice([current_rows.get(key), None, None]) or make_row(
                key
            )
            op = choice(
                [
                    "insert",
                    "insert",
                    "insert",
                    "update",
                    "update",
                    "update",
                    "delete",
                    "UPDATE",
                    None,
                ]
            )
            changed_at = at("2026-06-16") + choice(TIME_OFFSETS) - choice(TIME_OFFSETS)
            received_at = changed_at + choice(
                [
                    -TICK,
                    timedelta(minutes=5),
                    timedelta(minutes=5) + TICK,
                    timedelta(days=9),
                ]
            )
            changes.append(
                (
                    change_id,
                    op,
                    key,
                    *inject_nulls(current_rows[key][1:]),
                    changed_at,
                    received_at,
                )
            )
        return duplicate_and_shuffle(changes)

    accounts = [make_account(account_id) for account_id in ACCOUNT_IDS]
    subscriptions = [
        make_subscription(key) for key in [-(2**63), *range(-5, 330), 2**63 - 1]
    ]
    changed_keys = [
        choice([HOT_SUBSCRIPTION, rng.randrange(400), rng.randrange(400)])
        for _ in range(400)
    ]
    return {
        "plans": PLANS,
        "accounts": accounts,
        "subscriptions": subscriptions,
        "account_changes": make_change_log(
            rng.choices([404, 405, *ACCOUNT_IDS], k=40),
            make_account,
            {row[0]: row for row in accounts},
        ),
        "subscription_changes": make_change_log(
            changed_keys, make_subscription, {row[0]: row for row in subscriptions}
        ),
        "raw_plans": duplicate_and_shuffle(
            [
                *PLANS,
                (2, "Starter", "monthly", None),
                (99, "New", "annual"),
                (None, "", "Annual"),
            ]
        ),
        "raw_accounts": duplicate_and_shuffle(
            [inject_nulls(make_account(key)) for key in [404, 405, 1, 2, *ACCOUNT_IDS]]
        ),
        "raw_subscriptions": duplicate_and_shuffle(
            [
                inject_nulls(make_subscription(rng.randrange(300, 900)))
                for _ in range(300)
            ]
        ),
        "export_lines": [
            (line_number, "export.txt", line)
            for line_number, line in enumerate(duplicate_and_shuffle(EXPORT_LINES))
        ],
    }


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
