"""Reference SQL for the `network` plans."""

from flowtally.plans.activity_sql import LEGS
from flowtally.plans.agents_sql import AGENTS
from flowtally.plans.balances_sql import BALANCE_SNAPSHOT
from flowtally.plans.pricing_sql import round_to_cents, current_unit_price, usd_sum

AGENT_TRANSFERS = f"""
WITH totals AS (
    SELECT address AS from_address, payee AS to_address, asset, count(*) AS payments,
           sum(amount)::BIGINT AS amount, make_timestamp(min(seconds) * 1000000) AS first_time,
           make_timestamp(max(seconds) * 1000000) AS last_time
    FROM ({LEGS}) WHERE direction = 'out' AND payee IN ({AGENTS}) GROUP BY ALL)
SELECT from_address, to_address, asset, payments, amount,
       {round_to_cents("amount * " + current_unit_price("t.asset"))} AS usd_amount, first_time, last_time
FROM totals t"""

TRIGGER_CHAINS = """
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT c.aa_response_id, c.trigger_address, max(p.aa_response_id) AS parent_id
    FROM responses c LEFT JOIN responses p
      ON p.response_unit = c.trigger_unit AND p.aa_response_id < c.aa_response_id
    GROUP BY ALL),
chains AS (
    SELECT aa_response_id, parent_id, aa_response_id AS root_id, 0::BIGINT AS depth,
           trigger_address AS origin_address
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT c.aa_response_id, c.parent_id, root_id, depth + 1, origin_address
    FROM chains p JOIN parents c ON c.parent_id = p.aa_response_id)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM chains"""

ORIGIN_USERS = f"""
SELECT aa_address AS address, count(DISTINCT trigger_address) AS direct_users,
       count(DISTINCT origin_address) AS origin_users,
       count(DISTINCT origin_address) FILTER (NOT EXISTS (
           FROM responses d WHERE d.aa_address = r.aa_address AND d.trigger_address = origin_address
       )) AS hidden_users,
       count(*) FILTER (depth > 0) AS relayed_responses, max(depth) AS max_depth
FROM responses r JOIN ({TRIGGER_CHAINS}) USING (aa_response_id) GROUP BY aa_address"""

AGENT_CLUSTERS = f"""
WITH RECURSIVE triggers AS (
    SELECT trigger_address AS a, aa_address AS b FROM responses WHERE a IN ({AGENTS})),
links AS MATERIALIZED (SELECT a, b FROM triggers UNION SELECT b, a FROM triggers),
connected AS (
    SELECT aa_address AS address, aa_address AS other FROM responses
    UNION
    SELECT b, other FROM connected JOIN links ON a = address WHERE other < b),
members AS (SELECT address, min(other) AS cluster_id FROM connected GROUP BY address),
clusters AS (
    SELECT cluster_id, count(DISTINCT address) AS cluster_size,
           {usd_sum("usd_balance")} AS cluster_usd_balance
    FROM members LEFT JOIN ({BALANCE_SNAPSHOT}) USING (address) GROUP BY cluster_id)
FROM members JOIN clusters USING (cluster_id)"""

_TRANSFERS = f"""
SELECT if(direction = 'in', trigger_address, address) AS src,
       if(direction = 'in', address, payee) AS dst, seconds
FROM ({LEGS})"""

ADDRESS_INFLUENCE = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM ({_TRANSFERS}) WHERE src <> dst),
nodes AS MATERIALIZED (
    SELECT address, (SELECT count(*) FROM edges WHERE src = address) AS degree,
           count(*) OVER () AS n
    FROM (SELECT src AS address FROM edges UNION SELECT dst FROM edges)),
scores AS (
    SELECT 0 AS step, address, degree, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, address, degree, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + (SELECT coalesce(sum(score), 0) FROM scores WHERE degree = 0) / n)
    FROM scores LEFT JOIN (
        SELECT dst, sum(score / degree) AS received
        FROM scores JOIN edges ON src = address GROUP BY dst) ON dst = address
    WHERE step < 20)
SELECT address, address IN ({AGENTS}) AS is_agent, score FROM scores WHERE step = 20"""

FUND_TRACING = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({_TRANSFERS}),
arrivals AS (
    (SELECT aa_address AS address, epoch(TIMESTAMP '2024-09-30')::BIGINT AS reached
     FROM responses GROUP BY aa_address ORDER BY count(*) DESC, aa_address LIMIT 1)
    UNION
    SELECT dst, min(seconds) FROM arrivals JOIN transfers ON src = address AND seconds >= reached
    GROUP BY dst)
SELECT address, address IN ({AGENTS}) AS is_agent,
       make_timestamp(min(reached) * 1000000) AS reached_at
FROM arrivals GROUP BY address"""
