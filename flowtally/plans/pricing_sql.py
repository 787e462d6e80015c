"""Shared SQL fragments (DuckDB dialect) for pricing and USD arithmetic."""


def round_to_cents(value: str) -> str:
    """Return SQL that rounds a double's full decimal expansion to cents, half away from zero."""
    return f"printf('%.70f', {value})::DECIMAL(38, 2)::VARCHAR::DOUBLE"


def to_exact_decimal(value: str) -> str:
    """Return SQL that casts a USD value to decimal from its exact digits, not its shortest repr."""
    return f"printf('%.2f', {value})::DECIMAL(38, 2)"


def usd_sum(value: str) -> str:
    return f"sum({to_exact_decimal(value)})::VARCHAR::DOUBLE"


def _unit_price(asset: str, rate: str, metadata_table: str) -> str:
    decimals = f"(SELECT m.decimals FROM {metadata_table} m WHERE m.asset = {asset} AND m.decimals > 0)"
    return f"({rate} / if({asset} IS NULL, 1e9, pow(10, coalesce({decimals}, 0))))"


def current_unit_price(asset: str, metadata_table: str = "asset_metadata") -> str:
    """Return SQL for the USD price per smallest unit at the current rate."""
    rate = f"""(SELECT q.rate FROM rates q
        WHERE q.pair = coalesce({asset}, 'GBYTE') || '_USD' AND isfinite(q.rate) AND q.rate <> 0)"""
    return _unit_price(asset, rate, metadata_table)


def unit_price_as_of(asset: str, epoch_seconds: str) -> str:
    """Return SQL for the USD price per smallest unit at the rate as of `epoch_seconds`."""
    rate = f"""(SELECT CASE WHEN isfinite(q.rate) AND q.rate <> 0 THEN q.rate END
        FROM rate_history q
        WHERE q.pair = coalesce({asset}, 'GBYTE') || '_USD'
          AND epoch_us(q.valid_from) <= ({epoch_seconds}) * 1000000
        ORDER BY q.valid_from DESC, q.quote_id DESC LIMIT 1)"""
    return _unit_price(asset, rate, "asset_metadata")
