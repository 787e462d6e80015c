"""SQL equivalents of the `operations` plans."""

from flowtally.plans.activity_sql import (
    ACTIVITY_DAILY,
    ACTIVITY_DAILY_AS_OF_RATES,
    ACTIVITY_HOURLY,
    ACTIVITY_HOURLY_AS_OF_RATES,
    CALLS,
    LEGS,
)
from flowtally.plans.balances_sql import (
    BALANCE_SNAPSHOT,
    BALANCES_AS_OF_RATES,
    FIRST_CHECKS,
)
from flowtally.plans.catalog_sql import COMPLETED_METADATA
from flowtally.plans.pricing_sql import to_exact_decimal, usd_sum


def _table_summary_sql(job: str, table_sql: str, usd_col: str) -> str:
    return f"""
SELECT '{job}' AS job, count(*) AS row_count, count(DISTINCT address) AS agents,
       coalesce(min(period), 0) AS first_period, coalesce(max(period), 0) AS last_period,
       {usd_sum(usd_col)} AS usd_total, count(*) - count({usd_col}) AS unpriced_rows
FROM ({table_sql})"""


STORE_SUMMARY = f"""
WITH completed AS MATERIALIZED ({COMPLETED_METADATA})
FROM (
    WITH asset_metadata AS (FROM completed)
    {_table_summary_sql("activity_hourly", ACTIVITY_HOURLY, "usd_amount_in")}
    UNION ALL {_table_summary_sql("activity_daily", ACTIVITY_DAILY, "usd_amount_in")}
    UNION ALL {_table_summary_sql("balance_snapshot", BALANCE_SNAPSHOT, "usd_balance")})"""

LEDGER_DEFECTS = """
WITH timed AS (
    SELECT r.*, t.timestamp AS triggered, a.timestamp AS answered
    FROM responses r LEFT JOIN units t ON t.unit = trigger_unit
                     LEFT JOIN units a ON a.unit = response_unit)
SELECT aa_response_id, 'missing_trigger_unit' AS defect, aa_address AS address
FROM timed WHERE triggered IS NULL
UNION ALL
SELECT aa_response_id, 'missing_response_unit', aa_address
FROM timed WHERE response_unit IS NOT NULL AND answered IS NULL
UNION ALL
SELECT aa_response_id, 'answered_early', aa_address FROM timed WHERE answered < triggered
UNION ALL
SELECT aa_response_id, 'no_inflow', aa_address
FROM responses ANTI JOIN outputs ON unit = trigger_unit AND address = aa_address"""


def _activity_high_water_mark_sql(series: str, period_seconds: int) -> str:
    return f"""
WITH legs AS (
    SELECT aa_response_id AS id, seconds // {period_seconds} AS period,
           period < max(period) OVER () AS closed
    FROM ({LEGS})),
mark AS (
    SELECT coalesce(max(period), 0) AS last_period, coalesce(max(id), 0) AS last_response_id
    FROM legs WHERE closed)
SELECT '{series}' AS series, *,
       (SELECT count(*) FROM responses WHERE aa_response_id > last_response_id) AS pending,
       (SELECT count(DISTINCT id) FROM legs WHERE NOT closed AND id < last_response_id) AS overtaken
FROM mark"""


HIGH_WATER_MARKS = f"""
FROM ({_activity_high_water_mark_sql("hourly", 3600)})
UNION ALL FROM ({_activity_high_water_mark_sql("daily", 86400)})
UNION ALL SELECT 'snapshot', coalesce(max(period), 0), NULL, NULL, NULL FROM ({FIRST_CHECKS})"""

LATE_RESPONSES = f"""
WITH fronts AS (
    SELECT *, max(seconds) OVER (ORDER BY aa_response_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM ({CALLS}))
SELECT aa_response_id, aa_address AS address, seconds // 3600 AS period,
       front - seconds AS seconds_late, seconds // 86400 < front // 86400 AS late_for_day
FROM fronts WHERE seconds // 3600 < front // 3600"""

HOURLY_DAILY_GAPS = f"""
WITH hours AS (
    SELECT period // 24 AS day, address, asset, count(*) AS hours,
           sum(amount_in) AS amount_in, sum(amount_out) AS amount_out,
           sum({to_exact_decimal("usd_amount_in")}) AS usd_in, sum({to_exact_decimal("usd_amount_out")}) AS usd_out,
           sum(triggers_count) AS triggers, sum(bounced_count) AS bounces, sum(num_users) AS users
    FROM ({ACTIVITY_HOURLY}) GROUP BY ALL)
SELECT d.period, d.address, d.asset, hours,
       (d.amount_in - h.amount_in)::BIGINT AS amount_in_gap,
       (d.amount_out - h.amount_out)::BIGINT AS amount_out_gap,
       ({to_exact_decimal("usd_amount_in")} - usd_in)::DOUBLE AS usd_amount_in_gap,
       ({to_exact_decimal("usd_amount_out")} - usd_out)::DOUBLE AS usd_amount_out_gap,
       (triggers_count - triggers)::BIGINT AS triggers_count_gap,
       (bounced_count - bounces)::BIGINT AS bounced_count_gap,
       (num_users - users)::BIGINT AS num_users_gap
FROM ({ACTIVITY_DAILY}) d
JOIN hours h ON day = d.period AND h.address = d.address AND h.asset IS NOT DISTINCT FROM d.asset"""

UNEXPLAINED_BALANCE_CHANGES = f"""
WITH checks AS (
    SELECT epoch_us(checked_at) AS moment, address, nullif(asset, 'base') AS asset, balance
    FROM balance_checks),
pairs AS (
    SELECT moment AS since, lead(moment) OVER (ORDER BY moment) AS until
    FROM (SELECT DISTINCT moment FROM checks) QUALIFY until IS NOT NULL),
entries AS (
    SELECT since, until, address, asset, balance AS change, 0 AS flow
    FROM pairs JOIN checks ON moment = until
    UNION ALL
    SELECT since, until, address, asset, -balance, 0 FROM pairs JOIN checks ON moment = since
    UNION ALL
    SELECT since, until, address, asset, 0, if(direction = 'in', amount, -amount)
    FROM pairs JOIN ({LEGS}) ON seconds * 1000000 >= since AND seconds * 1000000 < until)
SELECT make_timestamp(since) AS from_time, make_timestamp(until) AS to_time, address, asset,
       sum(change)::BIGINT AS balance_change, sum(flow)::BIGINT AS net_flow,
       sum(change - flow)::BIGINT AS unexplained
FROM entries GROUP BY ALL HAVING unexplained <> 0"""

CONTROL_TOTALS = f"""
WITH entries AS (
    SELECT timestamp AS seconds, 'unit' AS kind FROM units
    UNION ALL BY NAME SELECT timestamp AS seconds, 'response' AS kind, aa_response_id
        FROM responses LEFT JOIN units ON unit = trigger_unit
    UNION ALL BY NAME SELECT timestamp AS seconds, 'output' AS kind, asset, amount
        FROM outputs LEFT JOIN units USING (unit)
    UNION ALL BY NAME SELECT seconds, 'leg' AS kind FROM ({LEGS}))
SELECT seconds // 86400 AS period, count(*) FILTER (kind = 'unit') AS unit_count,
       count(*) FILTER (kind = 'response') AS response_count,
       count(*) FILTER (kind = 'output') AS output_count,
       count(*) FILTER (kind = 'leg') AS leg_count,
       coalesce(sum(amount) FILTER (asset IS NULL), 0)::BIGINT AS native_amount,
       coalesce(max(aa_response_id), 0) AS last_response_id
FROM entries GROUP BY ALL"""

# Noon on 5, 6 and 7 October 2024 in epoch seconds, plus a cutoff later than all input.
_CYCLE_SECONDS = (1728129600, 1728216000, 1728302400, 2**62)


def _series_after_cycle_sql(cycle: int, cutoff_seconds: int) -> str:
    """Return SQL that fully recomputes the three series from the input visible to a cycle."""
    flows_expr = (
        "[amount_in, amount_out, triggers_count, bounced_count, num_users] AS flows"
    )
    activity_cols = f"period, address, asset, {flows_expr}, usd_amount_in AS usd"
    return f"""(
WITH responses AS (
    FROM all_responses WHERE aa_response_id < (
        SELECT coalesce(min(aa_response_id), {2**63}) FROM all_calls WHERE seconds >= {cutoff_seconds})),
balance_checks AS (FROM all_checks WHERE epoch(checked_at) < {cutoff_seconds})
SELECT {cycle} AS cycle, 'hourly' AS series, {activity_cols} FROM ({ACTIVITY_HOURLY_AS_OF_RATES})
UNION ALL SELECT {cycle}, 'daily', {activity_cols} FROM ({ACTIVITY_DAILY_AS_OF_RATES})
UNION ALL SELECT {cycle}, 'snapshot', period, address, asset, [balance], usd_balance
FROM ({BALANCES_AS_OF_RATES}))"""


CYCLE_LOG = f"""
WITH all_responses AS (FROM responses), all_calls AS ({CALLS}), all_checks AS (FROM balance_checks),
stored AS ({" UNION ALL ".join(_series_after_cycle_sql(*cycle_args) for cycle_args in enumerate(_CYCLE_SECONDS, 1))}),
changes AS (
    SELECT n.*, o.flows AS old_flows,
           coalesce({to_exact_decimal("n.usd")}, 0) - coalesce({to_exact_decimal("o.usd")}, 0) AS gain
    FROM stored n LEFT JOIN stored o
      ON o.cycle = n.cycle - 1 AND o.series = n.series AND o.period = n.period
     AND o.address = n.address AND o.asset IS NOT DISTINCT FROM n.asset)
SELECT cycle, series, count(flows) - count(old_flows) AS rows_added,
       count(*) FILTER (flows <> old_flows) AS rows_corrected,
       coalesce(max(period), 0) AS last_period,
       coalesce(sum(gain), 0)::VARCHAR::DOUBLE AS usd_change
FROM range(1, {len(_CYCLE_SECONDS) + 1}) cycles(cycle)
CROSS JOIN (VALUES ('hourly'), ('daily'), ('snapshot')) kinds(series)
LEFT JOIN changes USING (cycle, series) GROUP BY cycle, series"""
