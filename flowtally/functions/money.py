"""USD arithmetic: values are doubles rounded to cents, and their sums are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flowtally.functions.assets import NATIVE_DECIMALS, units_per_token
from flowtally.functions.columns import named

# At or above this magnitude, doubles are more than a cent apart, so rounding to cents is a no-op.
CENT_PRECISION_LIMIT = 2**46
_FRACTION_BITS = 58
BLOCK_USD = 2**20


def round_cents(value: str) -> Column:
    """Round the exact binary value of a double to cents, with ties away from zero.

    Spark's `round` uses the decimal representation and rounds 1.005 to 1.01, although that double
    is slightly below 1.005. This function splits the value into whole quarter dollars and a binary
    fraction of a quarter. Scaling by powers of two is lossless, and 25 times that fraction fits in
    a 64-bit integer, so the rounding itself uses integer arithmetic.
    """
    quarters = f"(abs({value}) * 4)"
    fraction = f"bigint(({quarters} - floor({quarters})) * {2**_FRACTION_BITS})"
    fraction_cents = (
        f"shiftright(25 * {fraction} + {2 ** (_FRACTION_BITS - 1)}, {_FRACTION_BITS})"
    )
    cents = f"bigint(signum({value})) * (25 * floor({quarters}) + {fraction_cents})"
    return expr(f"if(abs({value}) < {CENT_PRECISION_LIMIT}, {cents} / 100, {value})")


def usd(amount: str, unit_price: str) -> Column:
    """Convert an amount in base units to USD, rounded to cents; null if the price is missing."""
    return round_cents(f"({amount}) * ({unit_price})")


def valid_rate_or_null(rate: str) -> Column:
    """Return the rate if it is finite and non-zero, otherwise null."""
    return expr(f"if({rate} != 0 AND abs({rate}) < double('Infinity'), {rate}, NULL)")


def unit_price(rate: str) -> Column:
    """Return USD per base unit using the row's `asset` and `decimals`; null for an invalid rate."""
    return valid_rate_or_null(rate) / units_per_token(
        f"if(asset IS NULL, {NATIVE_DECIMALS}, decimals)"
    )


def _blocks(value: str) -> str:
    return f"rint(({value}) / {BLOCK_USD})"


def _remainder_cents(value: str) -> str:
    return f"bigint(rint((({value}) - {_blocks(value)} * {BLOCK_USD}) * 100))"


def _combine_usd_parts(blocks: str, remainder_cents: str) -> Column:
    dollars = f"sum({blocks}) * {BLOCK_USD}"
    cents = f"sum({remainder_cents})"
    # In both branches, only the final operation can lose precision that a double could represent.
    return expr(
        f"""if(abs({dollars}) < {CENT_PRECISION_LIMIT},
                         ({dollars} * 100 + {cents}) / 100, {dollars} + {cents} / 100)"""
    )


def usd_sum(value: str, minus: str | None = None) -> Column:
    """Sum USD values, optionally subtracting `minus` from each; null if all terms are null.

    The result is exact to the cent regardless of row order. Each value is split into whole blocks
    of about a million dollars and a remainder in cents. Both parts are whole numbers, so they sum
    exactly and several times faster than decimals.
    """
    terms = [value] if minus is None else [value, minus]
    return _combine_usd_parts(
        " - ".join(map(_blocks, terms)), " - ".join(map(_remainder_cents, terms))
    )


def usd_sums(*names: str) -> list[Column]:
    """Apply `usd_sum` to each column, keeping its original name."""
    return named(**{name: usd_sum(name) for name in names})


def usd_parts(*names: str) -> list[Column]:
    """Return partial sums (blocks and cents) of each USD column, for lossless re-aggregation."""
    parts = {"blocks": _blocks, "cents": _remainder_cents}
    return named(
        **{
            f"{name}_{part}": f"sum({fn(name)})"
            for name in names
            for part, fn in parts.items()
        }
    )


def usd_from_parts(*names: str) -> list[Column]:
    """Merge partial sums from `usd_parts`, equivalent to `usd_sums` over the original values."""
    return named(
        **{
            name: _combine_usd_parts(f"{name}_blocks", f"{name}_cents")
            for name in names
        }
    )


def exact_usd_sum(value: str) -> str:
    """Build a SQL aggregate whose collected result `cents_from_parts` converts to an exact sum."""
    return f"struct(sum({_blocks(value)}) AS blocks, sum({_remainder_cents(value)}) AS cents)"


def cents_from_parts(parts: tuple[float | None, int | None]) -> int:
    blocks, remainder_cents = parts
    return int(blocks or 0) * BLOCK_USD * 100 + (remainder_cents or 0)
