"""Tests comparing approximate and exact results on the sample, edge-case and empty ledgers."""

from bisect import bisect_left, bisect_right

import pytest
from flowtally.plans import activity_sql, estimates, users_sql
from tests.support import assert_rows_equal, query_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(sql, data_dir):
    return [tuple(row.values()) for row in query_duckdb(sql, data_dir).to_pylist()]


def test_approx_unique_users_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH calls AS (SELECT *, max(period) OVER () - period AS age FROM ({users_sql.DAILY_CALLS}))
        SELECT span, address, count(*), count(DISTINCT trigger_address)
        FROM calls JOIN (VALUES ('7d', 7), ('30d', 30), ('all', 99999)) s(span, days) ON age < days
        GROUP BY span, ROLLUP (address)"""
    exact_counts = {row[:2]: row[2:] for row in query_rows(sql, data_dir)}
    approx_rows = estimates.approx_unique_users(spark, data_dir).collect()
    assert len(approx_rows) == len(exact_counts)
    for span, address, calls, users in approx_rows:
        assert (calls, pytest.approx(users, rel=0.03, abs=1)) == exact_counts[
            span, address
        ]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = (
        f"SELECT asset, direction, list(amount) FROM ({activity_sql.LEGS}) GROUP BY ALL"
    )
    amounts_by_group = {row[:2]: sorted(row[2]) for row in query_rows(sql, data_dir)}
    approx_rows = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert len(approx_rows) == len(amounts_by_group)
    for row in approx_rows:
        amounts = amounts_by_group[row.asset, row.direction]
        assert (row.legs, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * row.legs
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * row.legs


def test_approx_heavy_recipients_returns_all_heavy_hitters_with_exact_counts(
    spark, data_dir
):
    sql = """
        SELECT address, count(*) AS payments, (sum(count(*)) OVER ())::BIGINT AS total
        FROM outputs WHERE address IS NOT NULL GROUP BY address QUALIFY payments * 500 >= total"""
    assert_rows_equal(
        estimates.approx_heavy_recipients(spark, data_dir), query_rows(sql, data_dir)
    )
