"""Reference SQL for the `catalog` plans."""

from flowtally.plans.activity_sql import LEGS

_LATEST_FETCHES = """
SELECT asset, name, decimals FROM metadata_fetches
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY fetch_id DESC) = 1"""

_LEGS_MISSING_METADATA = (
    f"FROM ({LEGS}) ANTI JOIN asset_metadata USING (asset) WHERE asset IS NOT NULL"
)

ASSET_CATALOG = "SELECT asset, name, decimals FROM asset_metadata"

UPSERTED_METADATA = f"""
WITH fetched AS ({_LATEST_FETCHES})
SELECT f.*, CASE WHEN m.asset IS NULL THEN 'inserted'
                 WHEN m.name <> f.name OR m.decimals IS DISTINCT FROM f.decimals THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM fetched f LEFT JOIN asset_metadata m ON m.asset = f.asset
UNION ALL
SELECT asset, name, decimals, 'unchanged' FROM asset_metadata ANTI JOIN fetched USING (asset)"""

COMPLETED_METADATA = f"""
SELECT asset, name, decimals, false AS added FROM asset_metadata
UNION ALL
SELECT *, true FROM ({_LATEST_FETCHES}) SEMI JOIN ({_LEGS_MISSING_METADATA}) USING (asset)"""

MISSING_ASSETS = f"""
SELECT asset, count(*) AS legs, count(DISTINCT address) AS agents,
       make_timestamp(min(seconds) * 1000000) AS first_seen,
       asset || '_USD' IN (SELECT pair FROM rates WHERE isfinite(rate) AND rate <> 0) AS priced
FROM ({_LEGS_MISSING_METADATA}) GROUP BY asset"""

DAILY_RATE_SUMMARY = """
WITH corrected AS (
    SELECT pair, rate, epoch_us(valid_from) AS since,
           floor(epoch(valid_from) / 86400)::BIGINT AS period
    FROM rate_history
    QUALIFY row_number() OVER (PARTITION BY pair, valid_from ORDER BY quote_id DESC) = 1),
weighted AS (
    SELECT *, lead(since, 1, (period + 1) * 86400000000)
              OVER (PARTITION BY pair, period ORDER BY since) - since AS lasted
    FROM corrected WHERE isfinite(rate) AND rate <> 0)
SELECT pair, period, count(*) AS quotes, min_by(rate, since) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, max_by(rate, since) AS close_rate,
       sum(rate * lasted) / sum(lasted) AS mean_rate
FROM weighted GROUP BY ALL"""

RATE_INTERVALS = """
WITH corrected AS (
    FROM rate_history
    QUALIFY row_number() OVER (PARTITION BY pair, valid_from ORDER BY quote_id DESC) = 1)
SELECT pair, valid_from, lead(valid_from) OVER (PARTITION BY pair ORDER BY valid_from) AS valid_to,
       quote_id, rate
FROM corrected"""
