"""A small synthetic ledger and its hand-computed expected results."""

from tests.support import at

HOUR = 480000
DAY = 20000
START = HOUR * 3600

RESPONSES = [
    (1, "u1", "A", "t1", "r1", 0),  # two inbound and two outbound outputs
    (2, "u1", "A", "t2", None, 0),  # repeat user, no response unit
    (3, "u2", "A", "t3", "r3", 1),  # bounced, with a refund
    (4, "A", "B", "r1", None, 0),  # one agent triggers another
    (5, "u1", "A", "t5", "r5", 0),  # repeat user in the next hour
    (6, "u3", "C", "t6", None, 0),  # unpriced token
    (7, "u2", "B", "t7", None, 0),  # latest period
]

# Late-arriving payment to A: its event time is in the first hour, but it arrives last.
LATE_RESPONSE = (8, "u9", "A", "t8", None, 0)

RATES = [("GBYTE_USD", 20.0), ("tok_USD", 0.5), ("own_USD", 1.0), ("raw_USD", 2.0)]

BALANCES = [
    ("A", "base", 3_000_000_000),
    ("A", "tok", 200),
    ("A", "own", 1000),  # self-issued
    ("B", "base", 0),
    ("C", "nop", 5000),
    ("D", "own", 5),
    ("E", "base", 500_000_000),
]

TABLES = {
    "responses": RESPONSES,
    "units": [
        ("t1", START),
        ("r1", START + 10),
        ("t8", START + 100),
        ("t3", START + 1800),
        ("t2", START + 3599),
        ("t5", START + 3600),
        ("r5", START + 3610),
        ("r3", START + 3650),  # attributed to the hour of its trigger
        ("t6", START + 3700),
        ("t7", START + 86400),
    ],
    "outputs": [
        ("t1", "A", None, 1_000_000_000),
        ("t1", "A", None, 500_000_000),
        ("t1", "u1", None, 7),  # change output to the sender
        ("r1", "B", "tok", 300),
        ("r1", "u1", "tok", 100),
        ("r1", "A", None, 9),  # change output to the agent
        ("t2", "A", None, 250_000_000),
        ("t3", "A", None, 100_000_000),
        ("r3", "u2", None, 90_000_000),
        ("t5", "A", None, 2_000_000_000),
        ("r5", "u1", "raw", 3),
        ("t6", "C", "nop", 5000),
        ("t7", "B", None, 1_000_000_000),
        ("t8", "A", None, 50_000_000),
    ],
    "balances": BALANCES,
    "balance_checks": [(at(START + 3601), *row) for row in BALANCES],
    "asset_definitions": [
        ("tok", 1_000_000, "A"),
        ("own", None, "A"),
        ("nop", None, "u3"),
        ("raw", 1000, "u1"),
    ],
    "asset_metadata": [("tok", "TOKEN", 2), ("own", "SHARE", 0), ("nop", "NOPRICE", 4)],
    "metadata_fetches": [],
    "rates": RATES,
    "rate_history": [(n, pair, rate, at(0)) for n, (pair, rate) in enumerate(RATES, 1)],
    "report_requests": [],
}

# Excludes the period_start_date column.
EXPECTED_HOURLY_ROWS = [
    (HOUR, "A", None, 1_850_000_000, 90_000_000, 37.0, 1.8, 4, 1, 2),
    (HOUR, "A", "tok", 0, 400, 0.0, 2.0, 2, 0, 1),
    (HOUR, "B", "tok", 300, 0, 1.5, 0.0, 1, 0, 1),
    (HOUR + 1, "A", None, 2_000_000_000, 0, 40.0, 0.0, 1, 0, 1),
    (HOUR + 1, "A", "raw", 0, 3, 0.0, 6.0, 1, 0, 1),
    (HOUR + 1, "C", "nop", 5000, 0, None, None, 1, 0, 1),
]

EXPECTED_REPAIRED_HOURLY_ROWS = [
    (HOUR, "A", None, 1_900_000_000, 90_000_000, 38.0, 1.8, 5, 1, 3),
    *EXPECTED_HOURLY_ROWS[1:],
]

EXPECTED_DAILY_ROWS = [
    (DAY, "A", None, 3_850_000_000, 90_000_000, 77.0, 1.8, 5, 1, 2),
    (DAY, "A", "raw", 0, 3, 0.0, 6.0, 1, 0, 1),
    (DAY, "A", "tok", 0, 400, 0.0, 2.0, 2, 0, 1),
    (DAY, "B", "tok", 300, 0, 1.5, 0.0, 1, 0, 1),
    (DAY, "C", "nop", 5000, 0, None, None, 1, 0, 1),
]

# Excludes the period and date columns.
EXPECTED_SNAPSHOT_ROWS = [
    ("A", None, 3_000_000_000, 60.0),
    ("A", "tok", 200, 1.0),
    ("B", None, 0, 0.0),
    ("C", "nop", 5000, None),
    ("D", "own", 5, 5.0),
    ("E", None, 500_000_000, 10.0),
]
