"""Arbitrary-precision integers, stored as strings because Spark decimals are limited to 38 digits."""

from decimal import MAX_EMAX, MAX_PREC, Context, Decimal, localcontext

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_DIGITS = 4
LIMB_BASE = 10**LIMB_DIGITS
DECIMALS = 16
"""Quotients and square roots are truncated to this many decimal places."""


def draw_integer(size: Column, seed: Column) -> Column:
    """Generate a uniformly distributed integer with ``size`` base-10000 limbs, deterministically from ``seed``."""

    def generate_limb(position: Column) -> Column:
        limb_hash = F.xxhash64(seed, position)
        leading_limb = (F.pmod(limb_hash, F.lit(LIMB_BASE - 1)) + 1).cast("string")
        padded_limb = F.lpad(
            F.pmod(limb_hash, F.lit(LIMB_BASE)).cast("string"), LIMB_DIGITS, "0"
        )
        return F.when(position == 1, leading_limb).otherwise(padded_limb)

    return F.array_join(
        F.transform(F.sequence(F.lit(1), size.cast("int")), generate_limb), ""
    )


def digest_answer(answer: Column) -> Column:
    """Return a 28-bit digest of the full answer string."""
    return F.conv(F.substring(F.md5(answer), 1, 7), 16, 10).cast("int")


def add(a: str, b: str) -> str:
    with _exact_decimal_context():
        return f"{Decimal(a) + Decimal(b):f}"


def multiply(a: str, b: str) -> str:
    with _exact_decimal_context():
        return f"{Decimal(a) * Decimal(b):f}"


def divide(a: str, b: str) -> str:
    with _exact_decimal_context():
        return f"{(Decimal(a).scaleb(DECIMALS) // Decimal(b)).scaleb(-DECIMALS):f}"


def square_root(a: str) -> str:
    with _exact_decimal_context():
        scaled = Decimal(a).scaleb(2 * DECIMALS)
        root = scaled.sqrt(Context(len(a) // 2 + DECIMALS + 3, Emax=MAX_EMAX)) // 1
        # Decimal.sqrt rounds to nearest, so the integer part can be too large by one.
        if root * root > scaled:
            root -= 1
        return f"{root.scaleb(-DECIMALS):f}"


def _exact_decimal_context():
    return localcontext(Context(MAX_PREC, Emax=MAX_EMAX))
