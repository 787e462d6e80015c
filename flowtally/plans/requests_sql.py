"""SQL equivalents of the `requests` plans."""

from flowtally.plans.activity_sql import ACTIVITY_DAILY, ACTIVITY_HOURLY
from flowtally.plans.balances_sql import BALANCES_HOURLY
from flowtally.plans.pricing_sql import usd_sum
from flowtally.plans.reports_sql import ACTIVITY_SUMS, with_metadata_sql

REQUESTED_ASSETS = """
WITH chosen AS (
    SELECT request_id,
           CASE WHEN NOT asset_given THEN 'all' WHEN asset IS NULL THEN 'native'
                ELSE 'token' END AS selection,
           CASE WHEN asset_given THEN coalesce(
               (SELECT m.asset FROM asset_metadata m WHERE m.asset = r.asset),
               (SELECT min(m.asset) FROM asset_metadata m WHERE m.name = r.asset),
               r.asset) END AS asset_id
    FROM report_requests r)
SELECT chosen.*, if(selection = 'native', 9, decimals) AS decimals,
       if(selection = 'native', 'GBYTE', name) AS symbol
FROM chosen LEFT JOIN asset_metadata ON asset = asset_id"""

VALIDATED_REQUESTS = """
WITH judged AS (
    SELECT request_id, CASE
        WHEN coalesce(report, '') NOT IN (
            'address_activity', 'address_tvl', 'total_tvl', 'total_activity', 'top_agents',
            'top_agents_by_tvl', 'top_agents_combined', 'top_assets_by_tvl',
            'top_assets_by_inflow', 'asset_catalog') THEN 'unknown_report'
        WHEN report IN ('top_agents', 'top_agents_combined')
         AND coalesce(metric, '') NOT IN (
            'usd_amount_in', 'usd_amount_out', 'triggers_count', 'num_users')
         AND (report = 'top_agents' OR metric IS DISTINCT FROM 'usd_balance') THEN 'unknown_metric'
        WHEN (starts_with(report, 'address_') OR starts_with(report, 'total_'))
         AND (from_period IS NULL OR to_period IS NULL) THEN 'missing_range'
        WHEN row_limit < 0 THEN 'negative_limit'
        ELSE 'ok' END AS status
    FROM report_requests),
clocked AS (
    SELECT *, floor(epoch(requested_at) / 3600)::BIGINT - 1 AS last_hour,
           floor(epoch(requested_at) / if(timeframe = 'daily', 86400, 3600))::BIGINT - 1 AS previous
    FROM report_requests),
filled AS (
    SELECT request_id, 'ok' AS status, if(timeframe = 'daily', 'daily', 'hourly') AS timeframe,
           coalesce(from_period, previous) AS from_period,
           coalesce(to_period, previous) AS to_period, coalesce(at_period, last_hour) AS at_period,
           CASE WHEN coalesce(row_limit, 0) <> 0 THEN least(row_limit, 1000)
                WHEN report <> 'top_agents_combined' THEN 50 END AS row_limit
    FROM clocked)
FROM judged LEFT JOIN filled USING (request_id, status)"""

_FACTS = f"""
SELECT 'hourly' AS grain, * FROM ({ACTIVITY_HOURLY})
UNION ALL SELECT 'daily', * FROM ({ACTIVITY_DAILY})"""

_REQUEST_PREDICATE = """f.period BETWEEN r.from_period AND r.to_period
    AND (selection = 'all' OR f.asset IS NOT DISTINCT FROM asset_id)"""

BATCH_ADDRESS_ACTIVITY = with_metadata_sql(f"""
SELECT request_id, f.* EXCLUDE (grain, period_start_date)
FROM report_requests r JOIN ({REQUESTED_ASSETS}) USING (request_id)
JOIN ({_FACTS}) f
  ON f.address = r.address AND grain = if(timeframe = 'daily', 'daily', 'hourly') AND {_REQUEST_PREDICATE}
WHERE report = 'address_activity'""")

BATCH_TOP_AGENTS = f"""
WITH asked AS (
    SELECT v.*, metric, selection, asset_id
    FROM ({VALIDATED_REQUESTS}) v JOIN report_requests USING (request_id)
    JOIN ({REQUESTED_ASSETS}) USING (request_id)
    WHERE report = 'top_agents' AND status = 'ok'),
totals AS (
    SELECT request_id, metric, row_limit, address, {ACTIVITY_SUMS}
    FROM asked r JOIN ({_FACTS}) f ON grain = timeframe AND {_REQUEST_PREDICATE} GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY CASE metric
           WHEN 'usd_amount_in' THEN usd_amount_in WHEN 'usd_amount_out' THEN usd_amount_out
           WHEN 'triggers_count' THEN triggers_count ELSE num_users END DESC NULLS LAST,
           address) AS position,
       * EXCLUDE (request_id, metric, row_limit)
FROM totals QUALIFY position <= row_limit"""

BATCH_ADDRESS_TVL = with_metadata_sql(f"""
SELECT request_id, f.* EXCLUDE (date)
FROM report_requests r JOIN ({REQUESTED_ASSETS}) USING (request_id)
JOIN ({BALANCES_HOURLY}) f ON f.address = r.address AND {_REQUEST_PREDICATE}
WHERE report = 'address_tvl'""")

BATCH_TOTAL_ACTIVITY = f"""
SELECT request_id, period, (sum(amount_in) FILTER (asset_given))::BIGINT AS amount_in,
       (sum(amount_out) FILTER (asset_given))::BIGINT AS amount_out, {ACTIVITY_SUMS}, decimals
FROM report_requests r JOIN ({REQUESTED_ASSETS}) USING (request_id)
JOIN ({_FACTS}) f ON grain = if(timeframe = 'daily', 'daily', 'hourly') AND {_REQUEST_PREDICATE}
WHERE report = 'total_activity' GROUP BY request_id, period, decimals"""

BATCH_TOTAL_TVL = f"""
SELECT request_id, period, (sum(balance) FILTER (asset_given))::BIGINT AS balance,
       {usd_sum("usd_balance")} AS usd_balance, decimals
FROM report_requests r JOIN ({REQUESTED_ASSETS}) USING (request_id)
JOIN ({BALANCES_HOURLY}) f ON {_REQUEST_PREDICATE}
WHERE report = 'total_tvl' GROUP BY request_id, period, decimals"""


def _batch_top_assets(report: str, facts_sql: str, amount_col: str) -> str:
    return with_metadata_sql(f"""
WITH totals AS (
    SELECT period, asset, sum({amount_col})::BIGINT AS total_{amount_col},
           {usd_sum(f"usd_{amount_col}")} AS total_usd_{amount_col}
    FROM ({facts_sql}) GROUP BY ALL)
SELECT request_id, row_number() OVER (
           PARTITION BY request_id
           ORDER BY total_usd_{amount_col} DESC NULLS LAST, totals.asset NULLS FIRST) AS position,
       totals.*
FROM ({VALIDATED_REQUESTS}) v JOIN report_requests USING (request_id)
JOIN totals ON period = v.at_period
WHERE report = '{report}' AND status = 'ok' QUALIFY position <= v.row_limit""")


BATCH_TOP_ASSETS_BY_TVL = _batch_top_assets(
    "top_assets_by_tvl", BALANCES_HOURLY, "balance"
)

BATCH_TOP_ASSETS_BY_INFLOW = _batch_top_assets(
    "top_assets_by_inflow", ACTIVITY_HOURLY, "amount_in"
)

BATCH_TOP_AGENTS_BY_TVL = f"""
WITH totals AS (
    SELECT request_id, period, f.address, (sum(balance) FILTER (asset_given))::BIGINT AS balance,
           {usd_sum("usd_balance")} AS usd_balance, decimals
    FROM ({VALIDATED_REQUESTS}) v JOIN report_requests USING (request_id)
    JOIN ({REQUESTED_ASSETS}) USING (request_id)
    JOIN ({BALANCES_HOURLY}) f
      ON period = v.at_period AND (selection = 'all' OR f.asset IS NOT DISTINCT FROM asset_id)
    WHERE report = 'top_agents_by_tvl' AND status = 'ok' GROUP BY ALL)
SELECT request_id, row_number() OVER (
           PARTITION BY request_id ORDER BY usd_balance DESC NULLS LAST, address) AS position,
       * EXCLUDE (request_id)
FROM totals"""

BATCH_TOP_AGENTS_COMBINED = f"""
WITH asked AS (
    SELECT v.*, metric FROM ({VALIDATED_REQUESTS}) v JOIN report_requests USING (request_id)
    WHERE report = 'top_agents_combined' AND status = 'ok'),
flows AS (
    SELECT request_id, address, {ACTIVITY_SUMS}
    FROM asked JOIN ({_FACTS}) ON grain = timeframe AND period BETWEEN from_period AND to_period
    WHERE usd_amount_in > 0 OR usd_amount_out > 0 GROUP BY ALL),
locked AS (
    SELECT request_id, address, {usd_sum("usd_balance")} AS usd_balance
    FROM asked JOIN ({BALANCES_HOURLY}) ON period = at_period WHERE usd_balance > 0 GROUP BY ALL),
totals AS (
    SELECT request_id, address, coalesce(COLUMNS(* EXCLUDE (request_id, address)), 0)
    FROM (FROM flows FULL JOIN locked USING (request_id, address))),
scored AS (
    SELECT totals.*, row_limit,
           CASE metric WHEN 'usd_amount_in' THEN usd_amount_in
               WHEN 'usd_amount_out' THEN usd_amount_out WHEN 'triggers_count' THEN triggers_count
               WHEN 'num_users' THEN num_users ELSE usd_balance END AS score,
           if(metric = 'usd_balance', usd_amount_in, usd_balance) AS fallback
    FROM totals JOIN asked USING (request_id))
SELECT request_id, row_number() OVER (
           PARTITION BY request_id
           ORDER BY score DESC, if(score = 0, fallback, 0) DESC, address) AS position,
       * EXCLUDE (request_id, row_limit, score, fallback)
FROM scored QUALIFY row_limit IS NULL OR position <= row_limit"""

_LEADER = "if(position = 1, address, NULL)"
_RESULT_ROWS = " UNION ALL ".join(
    f"SELECT request_id, {usd_expr} AS usd, {top_address_expr} AS leader, true AS present FROM ({query})"
    for query, usd_expr, top_address_expr in (
        (BATCH_TOP_AGENTS, "usd_amount_in", _LEADER),
        (BATCH_TOP_AGENTS_BY_TVL, "usd_balance", _LEADER),
        (BATCH_TOP_AGENTS_COMBINED, "usd_amount_in", _LEADER),
        (BATCH_ADDRESS_ACTIVITY, "usd_amount_in", "NULL"),
        (BATCH_ADDRESS_TVL, "usd_balance", "NULL"),
        (BATCH_TOTAL_ACTIVITY, "usd_amount_in", "NULL"),
        (BATCH_TOTAL_TVL, "usd_balance", "NULL"),
        (BATCH_TOP_ASSETS_BY_TVL, "total_usd_balance", "NULL"),
        (BATCH_TOP_ASSETS_BY_INFLOW, "total_usd_amount_in", "NULL"),
        (
            "FROM report_requests JOIN asset_metadata ON report = 'asset_catalog'",
            "NULL",
            "NULL",
        ),
    )
)

SERVING_SUMMARY = f"""
SELECT v.request_id, status, if(status = 'ok', count(present), NULL) AS row_count,
       {usd_sum("usd")} AS usd_total, max(leader) AS top_address
FROM ({VALIDATED_REQUESTS}) v
LEFT JOIN ({_RESULT_ROWS}) a ON a.request_id = v.request_id AND status = 'ok'
GROUP BY v.request_id, status"""
