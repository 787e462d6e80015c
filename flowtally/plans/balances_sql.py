"""Reference SQL for the `balances` plans."""

from flowtally.plans.activity_sql import LEGS
from flowtally.plans.pricing_sql import (
    round_to_cents,
    to_exact_decimal,
    current_unit_price,
    unit_price_as_of,
    usd_sum,
)

_SELF_ISSUED = """EXISTS (
    FROM asset_definitions d WHERE d.asset = b.asset AND b.asset <> 'base'
    AND coalesce(d.cap, 0) = 0 AND d.definer_address = b.address)"""

FIRST_CHECKS = """
SELECT floor(epoch(checked_at) / 3600)::BIGINT AS period, min(checked_at) AS checked_at
FROM balance_checks GROUP BY ALL"""

_CURRENT_HOLDINGS = f"""
SELECT 480086::BIGINT AS period, address, nullif(asset, 'base') AS asset, balance
FROM balances b WHERE NOT {_SELF_ISSUED}"""

_HOURLY_HOLDINGS = f"""
SELECT period, address, nullif(asset, 'base') AS asset, balance
FROM balance_checks b JOIN ({FIRST_CHECKS}) USING (checked_at) WHERE NOT {_SELF_ISSUED}"""

_PRICE_AT_START = unit_price_as_of("h.asset", "h.period * 3600")


def _snapshots_sql(holdings: str, unit_price: str) -> str:
    return f"""
SELECT period, make_timestamp(period * 3600 * 1000000) AS date, address, asset, balance,
       {round_to_cents("balance * price")} AS usd_balance
FROM (SELECT *, {unit_price} AS price FROM ({holdings}) h)"""


BALANCE_SNAPSHOT = _snapshots_sql(_CURRENT_HOLDINGS, current_unit_price("h.asset"))

BALANCES_HOURLY = _snapshots_sql(_HOURLY_HOLDINGS, current_unit_price("h.asset"))

BALANCES_AS_OF_RATES = _snapshots_sql(_HOURLY_HOLDINGS, _PRICE_AT_START)

TVL_COVERAGE = f"""
WITH flagged AS (
    SELECT nullif(asset, 'base') AS asset, balance, {_SELF_ISSUED} AS self_issued FROM balances b),
valued AS (SELECT *, {round_to_cents("balance * " + current_unit_price("h.asset"))} AS usd FROM flagged h)
SELECT asset,
       CASE WHEN self_issued THEN 'self_issued' WHEN usd IS NULL THEN 'unpriced'
            ELSE 'counted' END AS status,
       count(*) AS holdings, sum(balance)::BIGINT AS total_balance,
       {usd_sum("usd")} AS total_usd_balance
FROM valued GROUP BY ALL"""

AGENT_TVL_GAP_FILLED = f"""
WITH totals AS (
    SELECT period AS source_period, address, {usd_sum("usd_balance")} AS usd_balance
    FROM ({BALANCES_HOURLY}) GROUP BY ALL),
hours AS (
    SELECT unnest(generate_series(min(source_period), max(source_period))) AS period FROM totals),
sources AS (
    SELECT period, (SELECT max(source_period) FROM totals WHERE source_period <= period)
           AS source_period
    FROM hours)
SELECT period, address, source_period, usd_balance, period <> source_period AS carried
FROM sources JOIN totals USING (source_period)"""

TVL_CHANGE_ATTRIBUTION = f"""
WITH held AS ({_HOURLY_HOLDINGS}),
steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous_period
    FROM (SELECT DISTINCT period FROM held) QUALIFY previous_period IS NOT NULL),
paired AS (
    SELECT s.period, previous_period, address, asset,
           coalesce(max(balance) FILTER (held.period = previous_period), 0) AS old_balance,
           coalesce(max(balance) FILTER (held.period = s.period), 0) AS new_balance
    FROM steps s JOIN held ON held.period IN (s.period, previous_period) GROUP BY ALL),
priced AS (
    SELECT *, {unit_price_as_of("h.asset", "h.previous_period * 3600")} AS old_price,
           {_PRICE_AT_START} AS new_price
    FROM paired h),
valued AS (
    SELECT *, {to_exact_decimal(round_to_cents("old_balance * old_price"))} AS a,
           {to_exact_decimal(round_to_cents("old_balance * new_price"))} AS b,
           {to_exact_decimal(round_to_cents("new_balance * new_price"))} AS c
    FROM priced WHERE old_price IS NOT NULL AND new_price IS NOT NULL)
SELECT period, previous_period, address,
       sum(a)::VARCHAR::DOUBLE AS usd_before, sum(c)::VARCHAR::DOUBLE AS usd_after,
       sum(b - a)::VARCHAR::DOUBLE AS price_effect, sum(c - b)::VARCHAR::DOUBLE AS holding_effect
FROM valued GROUP BY ALL"""

ASSET_CONCENTRATION = f"""
WITH ranked AS (
    SELECT *, sum(balance) OVER (PARTITION BY asset) AS total,
           sum(balance) OVER largest AS so_far, row_number() OVER largest AS place
    FROM ({_CURRENT_HOLDINGS}) WHERE balance > 0
    WINDOW largest AS (PARTITION BY asset ORDER BY balance DESC, address))
SELECT asset, count(*) AS holders, total::BIGINT AS total_balance,
       min_by(address, place) AS top_holder, max(balance / total) AS top_share,
       sum(pow(balance / total, 2)) AS concentration,
       min(place) FILTER (2 * so_far > total) AS majority_holders
FROM ranked GROUP BY asset, total"""

AGENT_STATEMENTS = f"""
WITH flows AS (
    SELECT seconds // 86400 AS day, address, asset,
           sum(if(direction = 'in', amount, 0)) AS got,
           sum(if(direction = 'out', amount, 0)) AS paid
    FROM ({LEGS}) GROUP BY ALL),
holdings AS (
    SELECT address, asset, sum(balance) AS balance
    FROM (SELECT address, nullif(asset, 'base') AS asset, balance FROM balances
          UNION ALL SELECT address, asset, 0 FROM flows) b
    WHERE NOT EXISTS (FROM asset_definitions d WHERE d.asset = b.asset
                      AND coalesce(d.cap, 0) = 0 AND d.definer_address = b.address)
    GROUP BY ALL),
days AS (SELECT unnest(range(min(day), max(day) + 1)) AS period FROM flows),
statements AS (
    SELECT period, h.address, h.asset,
           sum(if(day = period, got, 0))::BIGINT AS amount_in,
           sum(if(day = period, paid, 0))::BIGINT AS amount_out,
           (max(balance) - sum(if(day > period, got - paid, 0)))::BIGINT AS closing_balance
    FROM holdings h CROSS JOIN days
    LEFT JOIN flows f ON f.address = h.address AND f.asset IS NOT DISTINCT FROM h.asset
    GROUP BY ALL)
SELECT period, address, asset, closing_balance - amount_in + amount_out AS opening_balance,
       amount_in, amount_out, closing_balance, {round_to_cents("closing_balance * price")} AS usd_balance
FROM (SELECT *, {unit_price_as_of("s.asset", "(s.period + 1) * 86400")} AS price FROM statements s)"""
