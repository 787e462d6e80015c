"""Asset naming conventions. A null asset denotes the native coin, except in raw balances."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The native coin's symbol, its decimals, and its asset id in raw balances.
NATIVE_SYMBOL = "GBYTE"
NATIVE_DECIMALS = 9
NATIVE_BALANCE_ID = "base"


def normalize_asset(asset: str) -> Column:
    """Normalise a raw balance's asset id by mapping the native coin to null."""
    return expr(f"nullif({asset}, '{NATIVE_BALANCE_ID}')")


def rate_pair(asset: str) -> Column:
    """Return the currency pair that quotes an asset in USD."""
    return expr(f"concat(coalesce({asset}, '{NATIVE_SYMBOL}'), '_USD')")


def quoted_assets(pair: str) -> Column:
    """Return the assets priced by a pair (the inverse of `rate_pair`); null for non-USD pairs."""
    token = f"left({pair}, length({pair}) - 4)"
    return expr(f"""CASE WHEN {pair} = '{NATIVE_SYMBOL}_USD' THEN array({token}, NULL)
                           WHEN endswith({pair}, '_USD') THEN array({token}) END""")


def asset_decimals(asset: str, catalog_decimals: str) -> Column:
    """Return an asset's decimals. The native coin has no catalogue row and uses a constant."""
    return expr(f"if({asset} IS NULL, {NATIVE_DECIMALS}, {catalog_decimals})")


def asset_symbol(asset: str, catalog_symbol: str) -> Column:
    """Return an asset's catalogue symbol, or `NATIVE_SYMBOL` for the native coin."""
    return expr(f"if({asset} IS NULL, '{NATIVE_SYMBOL}', {catalog_symbol})")


def units_per_token(decimals: str) -> Column:
    """Return the number of base units per token, or 1 if `decimals` is null or not positive."""
    return expr(f"power(10, greatest({decimals}, 0))")
