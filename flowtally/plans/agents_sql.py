"""Reference SQL for the `agents` plans."""

from flowtally.plans.activity_sql import ACTIVITY_DAILY, ACTIVITY_HOURLY, CALLS, LEGS
from flowtally.plans.balances_sql import BALANCE_SNAPSHOT
from flowtally.plans.pricing_sql import (
    round_to_cents,
    to_exact_decimal,
    current_unit_price,
    usd_sum,
)

AGENTS = "SELECT DISTINCT aa_address FROM responses"

AGENT_CALL_COUNTS = f"""
SELECT seconds // 86400 AS period, aa_address AS address, count(*) AS calls,
       count(*) FILTER (bounced = 1) AS bounced_calls, avg(bounced) AS bounce_rate,
       count(*) FILTER (response_unit IS NULL) AS silent_calls,
       count(*) FILTER (trigger_address IN ({AGENTS})) AS agent_calls,
       count(*) FILTER (aa_response_id NOT IN (SELECT aa_response_id FROM ({LEGS})))
           AS invisible_calls
FROM ({CALLS}) GROUP BY 1, 2"""

AGENT_OVERVIEW = f"""
WITH usage AS (
    SELECT aa_address AS address, count(*) AS calls, count(DISTINCT trigger_address) AS users,
           make_timestamp(min(seconds) * 1000000) AS first_call,
           make_timestamp(max(seconds) * 1000000) AS last_call
    FROM ({CALLS}) GROUP BY ALL),
volume AS (
    SELECT address, {usd_sum("usd_amount_in")} AS usd_amount_in,
           {usd_sum("usd_amount_out")} AS usd_amount_out
    FROM ({ACTIVITY_DAILY}) GROUP BY ALL),
locked AS (
    SELECT address, {usd_sum("usd_balance")} AS usd_balance FROM ({BALANCE_SNAPSHOT}) GROUP BY ALL)
SELECT address, coalesce(calls, 0) AS calls, coalesce(users, 0) AS users, first_call, last_call,
       usd_amount_in, usd_amount_out, usd_balance,
       CASE WHEN usd_balance > 0 THEN usd_amount_in / usd_balance END AS turnover
FROM (SELECT address FROM balances UNION {AGENTS})
LEFT JOIN usage USING (address) LEFT JOIN volume USING (address) LEFT JOIN locked USING (address)"""

AGENT_NET_POSITIONS = f"""
WITH hourly AS (
    SELECT seconds // 3600 AS period, address, asset,
           sum(if(direction = 'in', amount, -amount))::BIGINT AS net_amount
    FROM ({LEGS}) GROUP BY ALL),
running AS (
    SELECT *, (sum(net_amount) OVER (PARTITION BY address, asset ORDER BY period))::BIGINT
              AS running_net
    FROM hourly)
SELECT *, greatest(0, max(running_net) OVER (PARTITION BY address, asset ORDER BY period))
          - running_net AS drawdown
FROM running"""

LEADERBOARD_HISTORY = f"""
WITH inflows AS (
    SELECT period, address, {usd_sum("usd_amount_in")} AS usd FROM ({ACTIVITY_DAILY}) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY usd DESC NULLS LAST, address)
              AS position,
           usd / nullif(sum({to_exact_decimal("usd")}) OVER (PARTITION BY period), 0) AS share
    FROM inflows)
SELECT t.period, t.position, t.address, t.usd AS usd_amount_in, t.share,
       y.position AS previous_position
FROM ranked t LEFT JOIN ranked y ON y.address = t.address AND y.period = t.period - 1
WHERE t.position <= 50"""

OUTFLOW_SPIKES = f"""
WITH paid AS (
    SELECT period, address, coalesce(sum({to_exact_decimal("usd_amount_out")}), 0) AS usd
    FROM ({ACTIVITY_HOURLY}) GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(usd), 0) FROM paid w WHERE w.address = p.address
               AND w.period BETWEEN p.period - 168 AND p.period - 1) AS week
    FROM paid p WHERE usd >= 1000 AND period >= (SELECT min(period) + 168 FROM paid))
SELECT period, address, usd::DOUBLE AS usd_amount_out, week::DOUBLE AS usd_week_before
FROM compared WHERE usd > week"""

EXTERNAL_VOLUME = f"""
WITH sides AS (
    SELECT *, direction = 'in' AS inward,
           if(direction = 'in', trigger_address, payee) IN ({AGENTS}) AS internal
    FROM ({LEGS})),
volumes AS (
    SELECT seconds // 86400 AS period, asset,
           sum(if(inward AND NOT internal, amount, 0))::BIGINT AS external_in,
           sum(if(inward AND internal, amount, 0))::BIGINT AS internal_in,
           sum(if(NOT inward AND NOT internal, amount, 0))::BIGINT AS external_out,
           sum(if(NOT inward AND internal, amount, 0))::BIGINT AS internal_out
    FROM sides GROUP BY ALL)
SELECT * EXCLUDE (price), {round_to_cents("external_in * price")} AS usd_external_in,
       {round_to_cents("external_out * price")} AS usd_external_out
FROM (SELECT *, {current_unit_price("v.asset")} AS price FROM volumes v)"""

RETURNED_VOLUME = f"""
WITH sides AS (
    SELECT seconds // 86400 AS period, address, asset, direction,
           if(direction = 'in', trigger_address, payee) AS party, sum(amount) AS amount
    FROM ({LEGS}) GROUP BY ALL),
matched AS (
    SELECT i.period, i.address, i.asset, sum(i.amount)::BIGINT AS paid,
           sum(least(i.amount, coalesce(o.amount, 0)))::BIGINT AS returned
    FROM sides i LEFT JOIN sides o
      ON o.direction = 'out' AND o.period = i.period AND o.address = i.address
     AND o.party = i.party AND o.asset IS NOT DISTINCT FROM i.asset
    WHERE i.direction = 'in' GROUP BY ALL)
SELECT period, address, {usd_sum(round_to_cents("paid * price"))} AS usd_amount_in,
       {usd_sum(round_to_cents("returned * price"))} AS usd_returned,
       usd_returned / nullif(usd_amount_in, 0) AS returned_share
FROM (SELECT *, {current_unit_price("v.asset")} AS price FROM matched v) GROUP BY period, address"""

HOLDING_TIMES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY seconds, direction) AS turn FROM ({LEGS})),
totals AS (
    SELECT *, sum(if(direction = 'in', amount, 0)) OVER so_far AS got,
           sum(if(direction = 'out', amount, 0)) OVER so_far AS paid
    FROM numbered WINDOW so_far AS (PARTITION BY address, asset ORDER BY turn)),
covered AS (
    SELECT *, paid - greatest(max(paid - got) OVER so_far, 0) AS taken
    FROM totals WINDOW so_far AS (PARTITION BY address, asset ORDER BY turn)),
lots AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY address, asset ORDER BY turn) AS taken_before,
           max(taken) OVER (PARTITION BY address, asset) AS all_taken
    FROM covered),
matches AS (
    SELECT i.address, i.asset, i.all_taken, o.seconds - i.seconds AS held,
           least(i.got, o.taken) - greatest(i.got - i.amount, o.taken_before) AS part
    FROM lots i JOIN lots o ON i.address = o.address AND i.asset IS NOT DISTINCT FROM o.asset
    WHERE i.direction = 'in' AND part > 0),
times AS (
    SELECT address, asset, sum(part * held) / sum(part) AS mean_seconds,
           min(held) FILTER (2 * up_to >= all_taken) AS median_seconds
    FROM (
        SELECT *, sum(part) OVER (PARTITION BY address, asset ORDER BY held) AS up_to FROM matches)
    GROUP BY ALL)
SELECT l.address, l.asset, max(taken)::BIGINT AS matched_amount,
       (max(paid) - max(taken))::BIGINT AS unfunded_amount,
       (max(got) - max(taken))::BIGINT AS remaining_amount, mean_seconds, median_seconds,
       make_timestamp(min(seconds) FILTER (got > all_taken) * 1000000) AS oldest_remaining
FROM lots l LEFT JOIN times t ON l.address = t.address AND l.asset IS NOT DISTINCT FROM t.asset
GROUP BY ALL"""
