"""Tests for daily agent statements and user profit and loss, using hand-computed results."""

import pytest

from flowtally.cli import main
from flowtally.jobs.statements import agent_statement
from flowtally.plans.balances import agent_statements
from flowtally.plans.users import user_profit_loss
from tests.support import assert_rows_equal, at, collect_rows, count_scanned_rows
from tests.worked_ledger import DAY, START, TABLES

UNITS_PER_COIN = 10**9

# The coin price starts at 20 USD and rises to 40 USD one second after the first day ends.
EXPECTED_STATEMENTS = [
    (DAY, "A", None, -760_000_000, 3_850_000_000, 90_000_000, 3 * UNITS_PER_COIN, 60.0),
    (DAY, "A", "raw", 3, 0, 3, 0, 0.0),
    (DAY, "A", "tok", 600, 0, 400, 200, 1.0),
    (DAY + 1, "A", None, 3 * UNITS_PER_COIN, 0, 0, 3 * UNITS_PER_COIN, 120.0),
    (DAY + 1, "A", "raw", 0, 0, 0, 0, 0.0),
    (DAY + 1, "A", "tok", 200, 0, 0, 200, 1.0),
    (DAY, "B", None, -UNITS_PER_COIN, 0, 0, -UNITS_PER_COIN, -20.0),
    (DAY, "B", "tok", -300, 300, 0, 0, 0.0),
    (DAY + 1, "B", None, -UNITS_PER_COIN, UNITS_PER_COIN, 0, 0, 0.0),
    (DAY + 1, "B", "tok", 0, 0, 0, 0, 0.0),
    (DAY, "C", "nop", 0, 5000, 0, 5000, None),
    (DAY + 1, "C", "nop", 5000, 0, 0, 5000, None),
    (DAY, "D", "own", 5, 0, 0, 5, 5.0),
    (DAY + 1, "D", "own", 5, 0, 0, 5, 5.0),
    (DAY, "E", None, UNITS_PER_COIN // 2, 0, 0, UNITS_PER_COIN // 2, 10.0),
    (DAY + 1, "E", None, UNITS_PER_COIN // 2, 0, 0, UNITS_PER_COIN // 2, 20.0),
]


def extend_rate_history(*quotes):
    return [
        *TABLES["rate_history"],
        *((n, *quote) for n, quote in enumerate(quotes, 10)),
    ]


def test_statements_are_back_calculated_and_idempotent(
    spark, make_inputs, store, capsys
):
    inputs = make_inputs(
        rate_history=extend_rate_history(("GBYTE_USD", 40.0, at(START + 86401)))
    )
    for _ in range(2):
        assert_rows_equal(
            agent_statements(spark, inputs.root, store_dir=store.root),
            EXPECTED_STATEMENTS,
        )
    assert (
        collect_rows(agent_statement(store, "A", DAY + 1, DAY + 9))
        == EXPECTED_STATEMENTS[3:6]
    )
    main(f"statement C --store {store.root} --start {DAY} --end {DAY}".split(), spark)
    assert "nop" in capsys.readouterr().out


def test_single_agent_statement_avoids_full_scan(spark, sample_dir, store):
    statements = agent_statements(spark, sample_dir, store_dir=store.root)
    single_agent_df = agent_statement(store, statements.first().address, 0, 10**6)
    assert 0 < count_scanned_rows(single_agent_df) < statements.count() / 5


@pytest.mark.usefixtures("large_cluster_plans")
def test_user_payments_are_valued_at_point_in_time_rates(spark, make_inputs):
    quotes = [
        ("GBYTE_USD", 40.0, at(START + 1800)),
        ("GBYTE_USD", None, at(START + 3599.5)),
    ]
    assert_rows_equal(
        user_profit_loss(
            spark, make_inputs(rate_history=extend_rate_history(*quotes)).root
        ),
        [
            ("u1", 40.0, 6.5, -33.5, 6, 1, 1),
            ("u2", 4.0, 3.6, -0.4, 3, 1, 2),
            ("u3", 0.0, 0.0, 0.0, 1, 1, 1),
        ],
    )
