"""Schema definitions for the input and stored tables."""

_CATALOG_COLUMNS = "asset STRING, name STRING, decimals INT"
_KEY_COLUMNS = "period BIGINT, address STRING, asset STRING"
_AMOUNT_COLUMNS = "amount_in BIGINT, amount_out BIGINT"
_ACTIVITY_METRIC_COLUMNS = """
    usd_amount_in DOUBLE, usd_amount_out DOUBLE,
    triggers_count BIGINT, bounced_count BIGINT, num_users BIGINT"""
_BALANCE_COLUMNS = "balance BIGINT, usd_balance DOUBLE"
_ASSET_LABEL_COLUMNS = "decimals INT, symbol STRING"
_RANK_COLUMNS = "request_id BIGINT, position BIGINT"

INPUTS = {
    "responses": """
        aa_response_id BIGINT, trigger_address STRING, aa_address STRING,
        trigger_unit STRING, response_unit STRING, bounced INT""",
    "units": "unit STRING, timestamp BIGINT",
    "outputs": "unit STRING, address STRING, asset STRING, amount BIGINT",
    "balances": "address STRING, asset STRING, balance BIGINT",
    "balance_checks": "checked_at TIMESTAMP, address STRING, asset STRING, balance BIGINT",
    "asset_definitions": "asset STRING, cap BIGINT, definer_address STRING",
    "asset_metadata": _CATALOG_COLUMNS,
    "metadata_fetches": f"fetch_id BIGINT, fetched_at TIMESTAMP, {_CATALOG_COLUMNS}",
    "rates": "pair STRING, rate DOUBLE",
    "rate_history": "quote_id BIGINT, pair STRING, rate DOUBLE, valid_from TIMESTAMP",
    "report_requests": """
        request_id BIGINT, requested_at TIMESTAMP, report STRING, metric STRING, address STRING,
        asset_given BOOLEAN, asset STRING, timeframe STRING,
        from_period BIGINT, to_period BIGINT, at_period BIGINT, row_limit INT""",
}

ACTIVITY = """
    period BIGINT, period_start_date TIMESTAMP, address STRING, asset STRING,
    amount_in BIGINT, amount_out BIGINT, usd_amount_in DOUBLE, usd_amount_out DOUBLE,
    triggers_count BIGINT, bounced_count BIGINT, num_users BIGINT,
    creation_date TIMESTAMP, day BIGINT"""

ACTIVITY_REVISIONS = f"version BIGINT, {_KEY_COLUMNS}, outcome STRING, {_AMOUNT_COLUMNS}, {_ACTIVITY_METRIC_COLUMNS}"

SENDER_AGGREGATES = """
    period BIGINT, address STRING, asset STRING, trigger_address STRING,
    amount_in BIGINT, amount_out BIGINT, legs_in BIGINT, legs_out BIGINT,
    bounced_in BIGINT, bounced_out BIGINT, day BIGINT, batch BIGINT"""

SNAPSHOTS = """
    period BIGINT, date TIMESTAMP, address STRING, asset STRING,
    balance BIGINT, usd_balance DOUBLE, creation_date TIMESTAMP"""

BLOCK_SUMS = """
    length BIGINT, number BIGINT, scope STRING, address STRING,
    usd_amount_in_blocks DOUBLE, usd_amount_in_cents BIGINT,
    usd_amount_out_blocks DOUBLE, usd_amount_out_cents BIGINT,
    triggers_count BIGINT, bounced_count BIGINT, num_users BIGINT"""

STATEMENTS = f"""
    {_KEY_COLUMNS}, opening_balance BIGINT, {_AMOUNT_COLUMNS}, closing_balance BIGINT, usd_balance DOUBLE"""

CYCLE_LOG = """
    cycle BIGINT, series STRING, rows_added BIGINT, rows_corrected BIGINT,
    last_period BIGINT, usd_change DOUBLE"""

CATALOG = f"{_CATALOG_COLUMNS}, fetch_id BIGINT"

TOKENS = "asset STRING"

CURRENT_RATES = "pair STRING, quote_id BIGINT, rate DOUBLE, valid_from TIMESTAMP"

RATE_INTERVALS = """
    pair STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, quote_id BIGINT, rate DOUBLE,
    end_day BIGINT"""

LEDGER = {
    "responses": f"""
        {INPUTS["responses"]}, timestamp BIGINT, answer_day BIGINT, day BIGINT, last_id BIGINT""",
    "units": f"{INPUTS['units']}, day BIGINT",
    "outputs": f"{INPUTS['outputs']}, day BIGINT",
}

# Schema and lookup key columns for the rows a stream retains from earlier micro-batches.
STREAM_HISTORY = {
    "responses": (INPUTS["responses"], ("trigger_unit",)),
    "units": (INPUTS["units"], ("unit",)),
    "outputs": (INPUTS["outputs"], ("unit",)),
    "sides": (
        """aa_response_id BIGINT, trigger_address STRING, aa_address STRING, bounced INT,
           event_time TIMESTAMP, inward BOOLEAN, paying_unit STRING""",
        ("paying_unit",),
    ),
    "visits": (
        "period BIGINT, address STRING, trigger_address STRING",
        ("trigger_address", "address"),
    ),
}

FLOW_LEGS = """
    aa_response_id BIGINT, direction STRING, event_time TIMESTAMP, address STRING,
    trigger_address STRING, payee STRING, asset STRING, amount BIGINT, bounced INT"""

LEDGER_DEFECTS = "aa_response_id BIGINT, defect STRING, address STRING"

TOTAL_TVL = "period BIGINT, checked_at TIMESTAMP, holdings BIGINT, usd_balance DOUBLE"

LEADERBOARDS = """
    period BIGINT, position BIGINT, address STRING,
    usd_amount_in DOUBLE, triggers_count BIGINT, day BIGINT"""

USER_SKETCHES = "period BIGINT, address STRING, calls BIGINT, users_sketch BINARY"

DAILY_USERS = "period BIGINT, address STRING, new_users BIGINT, returning_users BIGINT"

REJECTED_REQUESTS = f"{INPUTS['report_requests']}, status STRING"

REPORT_RESULTS = {
    "address_activity": f"request_id BIGINT, {_KEY_COLUMNS}, {_AMOUNT_COLUMNS}, {_ACTIVITY_METRIC_COLUMNS}, {_ASSET_LABEL_COLUMNS}",
    "address_tvl": f"request_id BIGINT, {_KEY_COLUMNS}, {_BALANCE_COLUMNS}, {_ASSET_LABEL_COLUMNS}",
    "total_activity": f"""
        request_id BIGINT, period BIGINT, {_AMOUNT_COLUMNS}, {_ACTIVITY_METRIC_COLUMNS}, decimals INT""",
    "total_tvl": f"request_id BIGINT, period BIGINT, {_BALANCE_COLUMNS}, decimals INT",
    "top_agents": f"{_RANK_COLUMNS}, address STRING, {_ACTIVITY_METRIC_COLUMNS}",
    "top_agents_by_tvl": f"{_RANK_COLUMNS}, period BIGINT, address STRING, {_BALANCE_COLUMNS}, decimals INT",
    "top_agents_combined": f"{_RANK_COLUMNS}, address STRING, {_ACTIVITY_METRIC_COLUMNS}, usd_balance DOUBLE",
    "top_assets_by_tvl": f"""
        {_RANK_COLUMNS}, period BIGINT, asset STRING,
        total_balance BIGINT, total_usd_balance DOUBLE, {_ASSET_LABEL_COLUMNS}""",
    "top_assets_by_inflow": f"""
        {_RANK_COLUMNS}, period BIGINT, asset STRING,
        total_amount_in BIGINT, total_usd_amount_in DOUBLE, {_ASSET_LABEL_COLUMNS}""",
    "asset_catalog": "request_id BIGINT",
}
