"""Format durations as human-readable strings, such as ``-1.5 us`` or ``120 ms``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import RELIABLE_DIGITS, is_finite

# Each unit is 1/1000 of the previous one.
UNITS = ("s", "ms", "us", "ns")
CYCLE_UNITS = ("Mcycles", "kcycles", "cycles")

# Enough decimal places for any double, without trailing zeros.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

# Epsilon that avoids log(0) and is too small to affect any measurable duration.
_TINY = 1e-300


def format_durations(
    df: DataFrame, columns: Sequence[str], digits: int = 2, units: Sequence[str] = UNITS
) -> DataFrame:
    """Format duration columns as strings with ``digits`` significant digits.

    Inputs are in ``units[0]`` (seconds by default). Values are rounded half away from zero, then shown without
    an exponent in the largest unit that gives a magnitude of at least 1. Null and non-finite values return null.
    """
    # The rounded value is significand * 10 ** exponent. Each step is computed once in a temporary column,
    # because a single expression would generate code too large for the JVM to compile.
    exponent = F.col("_power")
    significand = F.col("_kept")
    unit_idx = F.col("_unit")
    # Add a tolerance so that values within floating-point error of a half round as a half.
    rounding_offset = 0.5 + 0.5 * 10.0 ** (digits - RELIABLE_DIGITS)
    best_unit_idx = F.greatest(
        F.least(F.ceil((F.log10(significand) + exponent) / -3), F.lit(len(units) - 1)),
        F.lit(0),
    )
    # Casting from a string gives the double nearest to the decimal value, which prints without rounding artifacts.
    magnitude = F.concat(significand, F.lit("e"), exponent + 3 * unit_idx).cast(
        "double"
    )
    suffix = F.elt(unit_idx + 1, *(F.lit(f" {name}") for name in units))
    for name in columns:
        duration = F.col(name)
        formatted = F.call_function(
            "format_number",
            magnitude * F.signum(duration) + 0.0,
            F.lit(_PLAIN_DECIMAL_FORMAT),
        )
        df = (
            df.withColumn(name, F.when(is_finite(duration), duration))
            .withColumn(
                "_power", F.floor(F.log10(F.abs(duration) + _TINY)) - (digits - 1)
            )
            .withColumn(
                "_kept",
                F.floor(F.abs(duration) / F.pow(10.0, exponent) + rounding_offset),
            )
            .withColumn("_unit", best_unit_idx)
            .withColumn(name, F.concat(formatted, suffix))
        )
    return df.drop("_power", "_kept", "_unit")
