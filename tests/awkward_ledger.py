"""Generate a random, schema-valid synthetic ledger that exercises edge cases.

It includes empty and non-ASCII names, tokens named like the native coin, units shared by several
responses, duplicate outputs, invalid rates, extreme ranges and timestamps on period boundaries.
"""

from random import Random

from flowtally.operators.reports import COMBINED_METRICS
from flowtally.operators.requests import REPORTS
from tests.support import NOW, at

_NOW_SECONDS = int(NOW.timestamp())
_CURRENT_HOUR = _NOW_SECONDS // 3600

_AGENTS = [
    "",
    "a",
    "A",
    "A ",
    "é",
    "～",
    "\U0001f600",
    "o'hare",
    *(f"G{n}" for n in range(8)),
]
_USERS = [f"u{n}" for n in range(25)]
_TOKENS = [
    "",
    "GBYTE",
    "base",
    "all",
    "native",
    "tok",
    "TOK",
    "huge",
    "nan",
    "inf",
    "zero",
    "odd",
]


def _random_timestamp(rng: Random) -> int:
    """Return a Unix timestamp: usually in the last three days, often on the hour, occasionally 0."""
    seconds = _NOW_SECONDS - rng.randrange(
        rng.choice([7200, 3 * 86400, 3 * 86400, 20 * 86400])
    )
    return rng.choice([seconds] * 60 + [seconds // 3600 * 3600] * 10 + [0])


def _generate_ledger(rng: Random) -> dict[str, list[tuple]]:
    responses, outputs, unit_ids = [], [], []
    for i in range(1, 400):
        agent = rng.choice(["A"] * 8 + _AGENTS)
        sender = rng.choice(["u0"] * 10 + _USERS + _AGENTS[:4])
        trigger_unit = (
            rng.choice(unit_ids[-6:]) if unit_ids and rng.random() < 0.35 else f"t{i}"
        )
        response_unit = rng.choice(
            [None, None, trigger_unit, *unit_ids[-2:], *[f"r{i}"] * 8]
        )
        unit_ids += [trigger_unit] + [response_unit] * (response_unit is not None)
        responses.append(
            (i * 3, sender, agent, trigger_unit, response_unit, int(rng.random() < 0.2))
        )
        response_payees = [sender, *rng.sample(_AGENTS, 2)]
        for unit, payees in (
            (trigger_unit, [agent] * 5),
            (response_unit, response_payees),
        ):
            for _ in range(rng.randrange(3) * (unit is not None)):
                amount = rng.choice(
                    [1, 1005, 2**53 + 1, *rng.sample(range(1, 10**11), 12)]
                )
                asset = rng.choice([None] * 8 + ["tok"] * 4 + _TOKENS)
                payment = (unit, rng.choice([*payees, agent, None]), asset, amount)
                outputs += [payment] * rng.choice([1, 1, 1, 2])
    units = [
        (unit, _random_timestamp(rng))
        for unit in sorted(set(unit_ids))
        if rng.random() < 0.95
    ]
    rng.shuffle(responses)
    return {
        "responses": responses,
        "units": [*units, ("idle", 2 * _NOW_SECONDS)],
        "outputs": outputs,
    }


def _generate_balances(rng: Random) -> list[tuple]:
    return [
        (agent, asset, rng.choice([0, -125, 500, 500, rng.randrange(10**12)]))
        for agent in [*_AGENTS[2:], "holder"]
        for asset in _TOKENS
        if rng.random() < 0.4
    ]


def _generate_balance_checks(rng: Random) -> list[tuple]:
    timestamps = [(_CURRENT_HOUR - hours_ago) * 3600 for hours_ago in (60, 26, 5, 1, 0)]
    timestamps += [
        timestamps[1] + 0.5,
        timestamps[3] + 1800,
        (_CURRENT_HOUR - 8) * 3600 + 3599.999999,
    ]
    checks = [
        (at(timestamp), *row)
        for timestamp in timestamps
        for row in _generate_balances(rng)
    ]
    # This hour's earliest check has only a self-issued balance, so the hour has no snapshot.
    return [*checks, (at((_CURRENT_HOUR - 8) * 3600), "A", "tok", 1)]


def _generate_quotes(rng: Random, pairs: list[str]) -> list[tuple]:
    quotes = []
    for quote_id in range(300):
        rate = rng.choice(
            [None, 0.0, float("nan"), float("inf"), *[rng.uniform(-1, 30)] * 9]
        )
        valid_from = at(
            _random_timestamp(rng) + rng.choice([0, 0, 0.000001, 20.25, -1])
        )
        if quotes and rng.random() < 0.15:
            quotes.append((quote_id, quotes[-1][1], rate, quotes[-1][3]))
        else:
            quotes.append(
                (quote_id, rng.choice(["GBYTE_USD"] * 5 + pairs), rate, valid_from)
            )
    return quotes + rng.sample(quotes, 20)


def _generate_request(rng: Random, request_id: int) -> tuple:
    timeframe = rng.choice(["hourly", "daily", "daily", "Daily", None])
    current_period = _CURRENT_HOUR // 24 if timeframe == "daily" else _CURRENT_HOUR
    return (
        request_id,
        at(_random_timestamp(rng)),
        rng.choice(
            [*REPORTS, *["top_agents", "address_activity"] * 6, "Total_tvl", None]
        ),
        rng.choice([*COMBINED_METRICS, *COMBINED_METRICS, "amount_in", None]),
        rng.choice(["A", "A", "A", "", "a", "nobody", None]),
        rng.random() < 0.6,
        rng.choice([None, None, "QUILVA", "quilva", "TWIN", "unknown", *_TOKENS[:7]]),
        timeframe,
        rng.choice(
            [
                None,
                -(2**63),
                current_period + 1,
                *[current_period - rng.randrange(90)] * 8,
            ]
        ),
        rng.choice([None, 2**63 - 1, *[current_period - rng.randrange(4)] * 4]),
        rng.choice([None, _CURRENT_HOUR - 26, _CURRENT_HOUR - 2]),
        rng.choice([None, None, 0, -1, 1, 3, 5000]),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    rates = {
        "GBYTE_USD": 20.125,
        "_USD": 0.001,
        "base_USD": -3.0,
        "tok_USD": 0.5,
        "TOK_USD": None,
        "tok_GBYTE": 9.0,
        "all_USD": 0.01,
        "huge_USD": 600.5,
        "nan_USD": float("nan"),
        "inf_USD": float("-inf"),
        "zero_USD": 0.0,
        "odd_USD": 1.5,
    }
    fetches = [
        (
            n,
            at(_random_timestamp(rng)),
            rng.choice(_TOKENS[4:]),
            "TWIN",
            rng.choice([None, 0, 2, 7]),
        )
        for n in range(-2, 12)
    ]
    return _generate_ledger(rng) | {
        "balances": _generate_balances(rng),
        "balance_checks": _generate_balance_checks(rng),
        "asset_definitions": [
            ("tok", None, "A"),
            ("base", 0, "A"),
            ("", 0, "é"),
            ("odd", 5, "G1"),
        ],
        "asset_metadata": [
            ("tok", "QUILVA", 2),
            ("zero", "QUILVA", 0),
            ("TOK", "tok", None),
            ("", "TWIN", 3),
            ("GBYTE", "", 4),
            ("odd", "TWIN", -2),
        ],
        "metadata_fetches": fetches + fetches[:3],
        "rates": list(rates.items()),
        "rate_history": _generate_quotes(rng, list(rates)),
        "report_requests": [
            _generate_request(rng, request_id) for request_id in range(200)
        ],
    }
