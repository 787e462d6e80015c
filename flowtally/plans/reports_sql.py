"""SQL equivalents of the `reports` plans, with their default parameters inlined."""

from flowtally.plans.activity_sql import ACTIVITY_DAILY, ACTIVITY_HOURLY
from flowtally.plans.balances_sql import BALANCES_HOURLY
from flowtally.plans.pricing_sql import usd_sum

ACTIVITY_SUMS = f"""
    {usd_sum("usd_amount_in")} AS usd_amount_in, {usd_sum("usd_amount_out")} AS usd_amount_out,
    sum(triggers_count)::BIGINT AS triggers_count, sum(bounced_count)::BIGINT AS bounced_count,
    sum(num_users)::BIGINT AS num_users"""
_AMOUNT_SUMS = (
    "sum(amount_in)::BIGINT AS amount_in, sum(amount_out)::BIGINT AS amount_out"
)

_MOST_ACTIVE_AGENT = (
    "(SELECT aa_address FROM responses GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1)"
)
_TOKEN = """coalesce((SELECT asset FROM asset_metadata WHERE asset = 'QUILVA'),
                     (SELECT min(asset) FROM asset_metadata WHERE name = 'QUILVA'), 'QUILVA')"""
_TOKEN_DECIMALS = f"(SELECT decimals FROM asset_metadata WHERE asset = {_TOKEN})"

_RECENT_HOURS = f"({ACTIVITY_HOURLY}) WHERE period BETWEEN 479366 AND 480085"
_RECENT_DAYS = f"({ACTIVITY_DAILY}) WHERE period BETWEEN 19973 AND 20002"
_RECENT_SNAPSHOTS = f"({BALANCES_HOURLY}) WHERE period BETWEEN 480024 AND 480085"
_LAST_SNAPSHOT = f"({BALANCES_HOURLY}) WHERE period = 480085"


def with_metadata_sql(query: str) -> str:
    """Return SQL that adds the asset's decimals and symbol to each row of `query`."""
    return f"""
SELECT t.*, if(t.asset IS NULL, 9, m.decimals) AS decimals,
       if(t.asset IS NULL, 'GBYTE', m.name) AS symbol
FROM ({query}) t LEFT JOIN asset_metadata m ON m.asset = t.asset"""


def _ranked_sql(query: str, order_by: str, limit: int | None = None) -> str:
    qualify_clause = f"QUALIFY position <= {limit}" if limit else ""
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS position, * FROM ({query}) {qualify_clause}"


ADDRESS_ACTIVITY = with_metadata_sql(
    f"SELECT * EXCLUDE (period_start_date) FROM {_RECENT_HOURS} AND address = {_MOST_ACTIVE_AGENT}"
)

ADDRESS_ACTIVITY_DAILY_TOKEN = with_metadata_sql(f"""
SELECT * EXCLUDE (period_start_date)
FROM {_RECENT_DAYS} AND address = {_MOST_ACTIVE_AGENT} AND asset = {_TOKEN}""")

ADDRESS_TVL = with_metadata_sql(
    f"SELECT * EXCLUDE (date) FROM {_RECENT_SNAPSHOTS} AND address = {_MOST_ACTIVE_AGENT}"
)

TOTAL_TVL = f"""
SELECT period, {usd_sum("usd_balance")} AS usd_balance FROM {_RECENT_SNAPSHOTS} GROUP BY period"""

TOTAL_TVL_NATIVE = f"""
SELECT period, sum(balance)::BIGINT AS balance, {usd_sum("usd_balance")} AS usd_balance,
       9 AS decimals
FROM {_RECENT_SNAPSHOTS} AND asset IS NULL GROUP BY period"""

TOTAL_ACTIVITY = f"SELECT period, {ACTIVITY_SUMS} FROM {_RECENT_HOURS} GROUP BY period"

TOTAL_ACTIVITY_DAILY_NATIVE = f"""
SELECT period, {_AMOUNT_SUMS}, {ACTIVITY_SUMS}, 9 AS decimals
FROM {_RECENT_DAYS} AND asset IS NULL GROUP BY period"""

TOP_AGENTS = _ranked_sql(
    f"SELECT address, {ACTIVITY_SUMS} FROM {_RECENT_HOURS} GROUP BY address",
    "usd_amount_in DESC NULLS LAST, address",
    50,
)

TOP_AGENTS_DAILY_TOKEN = f"""
WITH totals AS (
    SELECT address, {_AMOUNT_SUMS}, {ACTIVITY_SUMS}, {_TOKEN_DECIMALS} AS decimals
    FROM {_RECENT_DAYS} AND asset = {_TOKEN} GROUP BY address)
""" + " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, *
        FROM ({_ranked_sql("FROM totals", f"{metric} DESC NULLS LAST, address", 50)})"""
    for metric in ("usd_amount_in", "usd_amount_out", "triggers_count", "num_users")
)

TOP_AGENTS_BY_TVL = _ranked_sql(
    f"""SELECT period, address, {usd_sum("usd_balance")} AS usd_balance
        FROM {_LAST_SNAPSHOT} GROUP BY ALL""",
    "usd_balance DESC NULLS LAST, address",
)

TOP_AGENTS_BY_TVL_TOKEN = _ranked_sql(
    f"""SELECT period, address, balance, usd_balance, {_TOKEN_DECIMALS} AS decimals
        FROM ({BALANCES_HOURLY}) WHERE period = 480060 AND asset = {_TOKEN}""",
    "usd_balance DESC NULLS LAST, address",
)


def _combined_metrics_sql(activity_sql: str) -> str:
    return f"""
SELECT address, coalesce(COLUMNS(* EXCLUDE (address)), 0)
FROM (SELECT address, {ACTIVITY_SUMS}
      FROM {activity_sql} AND (usd_amount_in > 0 OR usd_amount_out > 0) GROUP BY address)
FULL JOIN (SELECT address, {usd_sum("usd_balance")} AS usd_balance
           FROM {_LAST_SNAPSHOT} AND usd_balance > 0 GROUP BY address) USING (address)"""


TOP_AGENTS_COMBINED = _ranked_sql(
    _combined_metrics_sql(
        f"({ACTIVITY_HOURLY}) WHERE period BETWEEN 480062 AND 480085"
    ),
    "usd_amount_in DESC, if(usd_amount_in = 0, usd_balance, 0) DESC, address",
)

TOP_AGENTS_COMBINED_BY_BALANCE = _ranked_sql(
    _combined_metrics_sql(f"({ACTIVITY_DAILY}) WHERE period = 20002"),
    "usd_balance DESC, if(usd_balance = 0, usd_amount_in, 0) DESC, address",
    1000,
)

TOP_ASSETS_BY_TVL = _ranked_sql(
    with_metadata_sql(f"""
SELECT period, asset, sum(balance)::BIGINT AS total_balance,
       {usd_sum("usd_balance")} AS total_usd_balance
FROM {_LAST_SNAPSHOT} GROUP BY ALL"""),
    "total_usd_balance DESC NULLS LAST, asset NULLS FIRST",
    50,
)

TOP_ASSETS_BY_INFLOW = _ranked_sql(
    with_metadata_sql(f"""
SELECT period, asset, sum(amount_in)::BIGINT AS total_amount_in,
       {usd_sum("usd_amount_in")} AS total_usd_amount_in
FROM ({ACTIVITY_HOURLY}) WHERE period = 480085 GROUP BY ALL"""),
    "total_usd_amount_in DESC NULLS LAST, asset NULLS FIRST",
    50,
)
