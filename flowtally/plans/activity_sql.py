"""Reference SQL for the `activity` plans."""

from flowtally.plans.pricing_sql import (
    round_to_cents,
    current_unit_price,
    unit_price_as_of,
)

CALLS = """
SELECT r.*, u.timestamp AS seconds FROM responses r JOIN units u ON u.unit = r.trigger_unit"""

LEGS = f"""
WITH calls AS ({CALLS})
SELECT aa_response_id, 'in' AS direction, seconds, aa_address AS address, trigger_address,
       o.address AS payee, asset, amount, bounced
FROM calls JOIN outputs o ON o.unit = trigger_unit AND o.address = aa_address
UNION ALL
SELECT aa_response_id, 'out', seconds, aa_address, trigger_address,
       o.address, asset, amount, bounced
FROM calls JOIN outputs o ON o.unit = response_unit AND o.address <> aa_address"""

FLOW_LEGS = f"""
SELECT aa_response_id, direction, make_timestamp(seconds * 1000000) AS event_time,
       address, trigger_address, payee, asset, amount, bounced
FROM ({LEGS})"""

_HOUR = "seconds // 3600"
_DAY = "seconds // 86400"
_MONDAY = "(seconds // 86400 + 3) // 7 * 7 - 3"


def _flow_stats_sql(period: str) -> str:
    return f"""
SELECT {period} AS period, address, asset, direction, sum(amount)::BIGINT AS amount,
       count(*) AS triggers_count, sum(bounced)::BIGINT AS bounced_count,
       count(DISTINCT trigger_address) AS num_users, max(aa_response_id) AS last_response_id
FROM ({LEGS}) GROUP BY ALL"""


def _activity_sql(period: str, unit_seconds: int, unit_price: str) -> str:
    return f"""
WITH stats AS ({_flow_stats_sql(period)}),
merged AS (
    SELECT coalesce(i.period, o.period) AS period, coalesce(i.address, o.address) AS address,
           coalesce(i.asset, o.asset) AS asset,
           coalesce(i.amount, 0) AS amount_in, coalesce(o.amount, 0) AS amount_out,
           coalesce(i.triggers_count, o.triggers_count) AS triggers_count,
           coalesce(i.bounced_count, o.bounced_count) AS bounced_count,
           coalesce(i.num_users, o.num_users) AS num_users
    FROM (FROM stats WHERE direction = 'in') i
    FULL JOIN (FROM stats WHERE direction = 'out') o
      ON i.period = o.period AND i.address = o.address AND i.asset IS NOT DISTINCT FROM o.asset)
SELECT period, make_timestamp(period * {unit_seconds} * 1000000) AS period_start_date,
       address, asset, amount_in, amount_out,
       {round_to_cents("amount_in * price")} AS usd_amount_in,
       {round_to_cents("amount_out * price")} AS usd_amount_out,
       triggers_count, bounced_count, num_users
FROM (SELECT *, {unit_price} AS price FROM merged a)
WHERE period < (SELECT max(period) FROM stats)"""


FLOW_STATS = _flow_stats_sql(_HOUR)

ACTIVITY_HOURLY = _activity_sql(_HOUR, 3600, current_unit_price("a.asset"))

ACTIVITY_DAILY = _activity_sql(_DAY, 86400, current_unit_price("a.asset"))

ACTIVITY_WEEKLY = _activity_sql(_MONDAY, 86400, current_unit_price("a.asset"))

ACTIVITY_HOURLY_AS_OF_RATES = _activity_sql(
    _HOUR, 3600, unit_price_as_of("a.asset", "(a.period + 1) * 3600")
)

ACTIVITY_DAILY_AS_OF_RATES = _activity_sql(
    _DAY, 86400, unit_price_as_of("a.asset", "(a.period + 1) * 86400")
)

RESTATED_ACTIVITY = f"""
WITH updated AS (
    SELECT asset, decimals FROM (FROM asset_metadata UNION ALL BY NAME FROM metadata_fetches)
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY fetch_id DESC NULLS LAST) = 1),
revalued AS (
    SELECT period, address, asset,
           usd_amount_in AS old_usd_amount_in, usd_amount_out AS old_usd_amount_out,
           {round_to_cents("amount_in * price")} AS usd_amount_in,
           {round_to_cents("amount_out * price")} AS usd_amount_out
    FROM (SELECT *, {current_unit_price("d.asset", "updated")} AS price FROM ({ACTIVITY_DAILY}) d))
FROM revalued WHERE usd_amount_in <> old_usd_amount_in OR usd_amount_out <> old_usd_amount_out"""

ACTIVITY_REVISIONS = f"""
WITH legs AS (SELECT *, {_DAY} AS period, direction = 'in' AS inward FROM ({LEGS})),
versions AS (
    SELECT aa_response_id AS version, max(period) OVER (ORDER BY aa_response_id) AS open_day
    FROM (SELECT DISTINCT aa_response_id, period FROM legs)
    QUALIFY aa_response_id = max(aa_response_id) OVER () OR period > max(period) OVER (
        ORDER BY aa_response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
shown AS (
    SELECT *,
           inward = bool_or(inward) OVER (PARTITION BY version, period, address, asset) AS counted
    FROM versions JOIN legs ON aa_response_id <= version AND period < open_day),
whole AS (
    SELECT version, period, address, asset,
           sum(if(inward, amount, 0))::BIGINT AS amount_in,
           sum(if(inward, 0, amount))::BIGINT AS amount_out,
           count(*) FILTER (counted) AS triggers_count,
           (sum(bounced) FILTER (counted))::BIGINT AS bounced_count,
           count(DISTINCT trigger_address) FILTER (counted) AS num_users
    FROM shown GROUP BY ALL),
changed AS (
    SELECT *, {current_unit_price("whole.asset")} AS price,
           if(row_number() OVER same_row = 1, 'inserted', 'corrected') AS outcome
    FROM whole WINDOW same_row AS (PARTITION BY period, address, asset ORDER BY version)
    QUALIFY [amount_in, amount_out, triggers_count, bounced_count, num_users] IS DISTINCT FROM
        lag([amount_in, amount_out, triggers_count, bounced_count, num_users]) OVER same_row)
SELECT version, period, address, asset, outcome, amount_in, amount_out,
       {round_to_cents("amount_in * price")} AS usd_amount_in,
       {round_to_cents("amount_out * price")} AS usd_amount_out, triggers_count, bounced_count, num_users
FROM changed"""
