"""Numeric expressions and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RELIABLE_DIGITS = 15
"""Number of significant decimal digits a double is guaranteed to preserve."""


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Return whether an array contains no null, NaN or infinite values, or null for a null array.

    The NaN lookup also detects null elements, which make it return null. Unlike ``forall``, this supports codegen.
    """
    no_nan_or_null = F.array_contains(values, math.nan).eqNullSafe(False)
    no_infinity = ~F.array_contains(values, math.inf) & ~F.array_contains(
        values, -math.inf
    )
    return F.when(values.isNotNull(), no_nan_or_null & no_infinity)


def geometric_mean(value: Column) -> Column:
    """Aggregate the positive values into their geometric mean, or null if there are none."""
    return F.exp(F.avg(F.log(value)))


def round_to_percent(fraction: Column) -> Column:
    """Convert a fraction to a whole-number percentage, rounding half away from zero.

    Only ``RELIABLE_DIGITS`` significant digits are used, so 0.28499999999999992 is treated as 0.285.
    This requires decimal arithmetic, which is applied only to the few values close to a rounding tie.
    """
    percent = fraction * 100
    is_near_half = (
        F.abs(percent - F.rint(percent))
        + F.abs(percent) * 10.0 ** (1 - RELIABLE_DIGITS)
        >= 0.5
    )
    decimal_fraction = F.format_string(f"%.{RELIABLE_DIGITS - 1}e", fraction).try_cast(
        "decimal(34,20)"
    )
    return F.coalesce(
        F.when(is_near_half, F.round(decimal_fraction * 100).cast("double")),
        F.rint(percent) + 0.0,
    )


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers. The result is exact even for negative values and values beyond double precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def array_median(values: Column) -> Column:
    """Return the median of a small array, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic, for any positive degrees of freedom ``dof``.

    Uses the regularized incomplete beta function from Commons Math, which is on Spark's classpath.
    """
    beta_method = F.lit("org.apache.commons.math3.special.Beta"), F.lit(
        "regularizedBeta"
    )
    return F.reflect(*beta_method, dof / (dof + t * t), dof / 2, F.lit(0.5)).cast(
        "double"
    )
