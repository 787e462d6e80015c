"""SQL equivalents of the `users` plans."""

from flowtally.plans.activity_sql import CALLS, LEGS
from flowtally.plans.pricing_sql import (
    round_to_cents,
    current_unit_price,
    unit_price_as_of,
    usd_sum,
)

DAILY_CALLS = f"""
SELECT aa_address AS address, seconds // 86400 AS period, trigger_address FROM ({CALLS})"""

UNIQUE_USERS = f"""
SELECT ['agent_day', 'agent', 'day', 'all'][grouping(address, period) + 1] AS level,
       address, period, count(*) AS calls, count(DISTINCT trigger_address) AS users
FROM ({DAILY_CALLS}) GROUP BY CUBE (address, period)"""

ROLLING_ACTIVE_USERS = f"""
WITH calls AS ({DAILY_CALLS})
SELECT d.address, d.period,
       count(DISTINCT trigger_address) FILTER (c.period = d.period) AS users_1d,
       count(DISTINCT trigger_address) FILTER (c.period > d.period - 7) AS users_7d,
       count(DISTINCT trigger_address) AS users_30d
FROM (SELECT DISTINCT address, period FROM calls) d
JOIN calls c ON c.address = d.address AND c.period BETWEEN d.period - 29 AND d.period
GROUP BY d.address, d.period"""

USER_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT address, trigger_address,
           date_trunc('week', DATE '1970-01-01' + period::INT)::DATE AS week
    FROM ({DAILY_CALLS})),
cohorts AS (
    SELECT address, trigger_address, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY address, min(week)) AS cohort_size
    FROM weeks GROUP BY address, trigger_address)
SELECT address, cohort_week, (week - cohort_week) // 7 AS weeks_later, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (address, trigger_address) GROUP BY 1, 2, 3, 4"""

TOP_USERS = f"""
WITH paid AS (
    SELECT address, trigger_address, asset, sum(amount)::BIGINT AS amount, count(*) AS legs
    FROM ({LEGS}) WHERE direction = 'in' GROUP BY ALL),
senders AS (
    SELECT address, trigger_address, {usd_sum("usd")} AS usd_amount_in, sum(legs)::BIGINT AS legs
    FROM (SELECT *, {round_to_cents("amount * " + current_unit_price("p.asset"))} AS usd FROM paid p) GROUP BY ALL)
SELECT address,
       row_number() OVER (PARTITION BY address
                          ORDER BY usd_amount_in DESC NULLS LAST, trigger_address) AS position,
       trigger_address, usd_amount_in, legs
FROM senders QUALIFY position <= 10"""

AUDIENCE_OVERLAP = """
WITH members AS (
    SELECT aa_address, trigger_address, count(*) OVER (PARTITION BY aa_address) AS users
    FROM responses GROUP BY aa_address, trigger_address)
SELECT a.aa_address AS address_a, b.aa_address AS address_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b
  ON a.trigger_address = b.trigger_address AND a.aa_address < b.aa_address
GROUP BY 1, 2, 3, 4 HAVING a.users + b.users - count(*) <= 10 * count(*)"""

USER_PROFIT_LOSS = f"""
WITH priced AS (SELECT *, {unit_price_as_of("l.asset", "l.seconds")} AS price FROM ({LEGS}) l),
valued AS (
    SELECT if(direction = 'in', trigger_address, payee) AS user_address, address, direction,
           {round_to_cents("amount * price")} AS usd
    FROM priced)
SELECT user_address,
       coalesce({usd_sum("if(direction = 'in', usd, NULL)")}, 0) AS usd_paid,
       coalesce({usd_sum("if(direction = 'out', usd, NULL)")}, 0) AS usd_received,
       coalesce({usd_sum("if(direction = 'out', usd, -usd)")}, 0) AS usd_net,
       count(*) AS legs, count(*) - count(usd) AS unpriced_legs, count(DISTINCT address) AS agents
FROM valued WHERE user_address NOT IN (SELECT aa_address FROM responses) GROUP BY user_address"""
