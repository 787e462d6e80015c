"""SQL equivalents of the `streams` plans that have no batch counterpart."""

from flowtally.plans.activity_sql import ACTIVITY_HOURLY
from flowtally.plans.balances_sql import BALANCES_HOURLY, FIRST_CHECKS
from flowtally.plans.pricing_sql import usd_sum
from flowtally.plans.users_sql import DAILY_CALLS

SLIDING_LEADERBOARDS = f"""
WITH hourly AS MATERIALIZED ({ACTIVITY_HOURLY}),
totals AS (
    SELECT b.period, address, {usd_sum("usd_amount_in")} AS usd_amount_in,
           sum(triggers_count)::BIGINT AS triggers_count
    FROM (SELECT DISTINCT period FROM hourly) b
    JOIN hourly h ON h.period BETWEEN b.period - 23 AND b.period GROUP BY ALL)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY usd_amount_in DESC NULLS LAST, address)
           AS position,
       address, usd_amount_in, triggers_count
FROM totals QUALIFY position <= 50"""

NEW_AND_RETURNING_USERS = f"""
WITH visits AS (
    SELECT *, period = min(period) OVER (PARTITION BY address, trigger_address) AS is_first
    FROM (SELECT DISTINCT * FROM ({DAILY_CALLS})))
SELECT period, address, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (NOT is_first) AS returning_users
FROM visits GROUP BY ALL"""

LATEST_RATES = """
SELECT pair, quote_id, rate, make_timestamp(epoch_us(q.valid_from)) AS valid_from
FROM rate_history q
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY q.valid_from DESC, quote_id DESC) = 1"""

HOURLY_TOTAL_TVL = f"""
SELECT period, make_timestamp(epoch_us(f.checked_at)) AS checked_at, count(*) AS holdings,
       {usd_sum("usd_balance")} AS usd_balance
FROM ({BALANCES_HOURLY}) JOIN ({FIRST_CHECKS}) f USING (period) GROUP BY ALL"""
