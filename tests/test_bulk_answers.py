"""Tests that high-fan-out report results are computed without a single-partition bottleneck."""

import pytest
from flowtally.operators.ordering import rank_per_group
from tests.support import assert_rows_equal, at
from tests.worked_ledger import HOUR, START

AGENT_COUNT = 120


def make_request(request_id, report, metric=None, limit=None, hours=30, address=None):
    params = (
        report,
        metric,
        address,
        False,
        None,
        "hourly",
        HOUR,
        HOUR + hours,
        HOUR,
        limit,
    )
    return (request_id, at(START + 3 * 86400), *params)


@pytest.fixture
def asking(make_inputs):
    """Return a factory for input directories with requests and tied, negative and unpriced amounts."""
    call_ids = range(3 * AGENT_COUNT)
    assets = ("own", "nop", "tok", "raw")

    def make_input_dir(*requests):
        return make_inputs(
            responses=[
                (n + 1, f"u{n % 7}", f"a{n % AGENT_COUNT}", f"t{n}", None, 0)
                for n in call_ids
            ],
            units=[(f"t{n}", START + n % 49 * 3600) for n in call_ids],
            outputs=[
                (f"t{n}", f"a{n % AGENT_COUNT}", assets[n % 4], n % 11 - 3)
                for n in call_ids
            ],
            balance_checks=[
                (at(START), f"a{n}", assets[n % 3], n % 9) for n in range(AGENT_COUNT)
            ],
            report_requests=requests,
        ).root

    return make_input_dir


@pytest.mark.usefixtures("large_cluster_plans")
def test_ranks_group_across_partitions(spark):
    df = spark.range(300).selectExpr("if(id < 250, NULL, 'small') AS board", "id")
    expected = [
        (250 - n, None, n) if n < 250 else (300 - n, "small", n) for n in range(300)
    ]
    assert_rows_equal(rank_per_group(df, ["board"], [df.id.desc()]), expected)
