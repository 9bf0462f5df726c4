"""Least-squares linear regression over each row's sample arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfdelta.functions.numbers import all_finite


def sample_validation_error(x: Column, y: Column) -> Column:
    """Return an error code if no line can be fitted to the samples, or null if they are valid."""
    return (
        F.when(x.isNull() | y.isNull(), "missing_samples")
        .when(F.size(x) != F.size(y), "unequal_samples")
        .when(~(all_finite(x) & all_finite(y)), "bad_sample")
        .when(F.array_min(x).eqNullSafe(F.array_max(x)), "too_few_distinct_x")
    )


def fit_lines(df: DataFrame, *keys: str) -> DataFrame:
    """Regress array ``y`` on array ``x``, returning n, slope, intercept and r_squared for each key.

    All four are null if :func:`sample_validation_error` reports an error. A constant ``y`` is a perfect
    fit with zero slope. Rows with equal keys must be exact duplicates. Points are summed map-side in
    sorted order, so only the sums are shuffled and sample order cannot affect floating-point rounding.
    """
    scales = _scaling_columns()
    terms = _regression_terms(F.col("x"), F.col("y"))
    sums = (
        df.select(
            *keys,
            _sorted_valid_points().alias("points"),
            *(scale.alias(name) for name, scale in scales.items()),
        )
        .withColumn("n", F.array_size("points").cast("bigint"))
        .select("*", F.inline_outer("points"))
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("n", *scales)),
            *(F.sum(terms[name]).alias(name) for name in terms),
        )
    )
    return _fit_from_sums(sums, keys)


def with_line_fit(df: DataFrame) -> DataFrame:
    """Add the four output columns of :func:`fit_lines` to every row without a shuffle."""
    initial_sums = F.struct(
        *(F.lit(0.0).alias(name) for name in _regression_terms(F.col("x"), F.col("y")))
    )

    def add_point(acc: Column, point: Column) -> Column:
        return F.struct(
            *(
                (acc[name] + term).alias(name)
                for name, term in _regression_terms(point["x"], point["y"]).items()
            )
        )

    with_sums = df.withColumns(
        {"points": _sorted_valid_points(), **_scaling_columns()}
    ).withColumns(
        {
            "n": F.array_size("points").cast("bigint"),
            "sums": F.aggregate("points", initial_sums, add_point),
        }
    )
    # The generator blocks predicate pushdown, which would recompute the sums for each reference in a later filter.
    return _fit_from_sums(
        with_sums.select("*", F.inline_outer(F.array("sums"))), df.columns
    )


def _sorted_valid_points() -> Column:
    return F.when(
        sample_validation_error(F.col("x"), F.col("y")).isNull(),
        F.sort_array(F.arrays_zip("x", "y")),
    )


def _scaling_columns() -> dict[str, Column]:
    return {f"{axis}_low": F.array_min(axis) for axis in "xy"} | {
        f"{axis}_unit": _unit(F.col(axis)) for axis in "xy"
    }


def _regression_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return a point's contribution to each sum, shifted by the minimum to avoid catastrophic cancellation."""
    u, v = (
        value / F.col(f"{axis}_unit") - F.expr(f"{axis}_low / {axis}_unit")
        for axis, value in zip("xy", (x, y))
    )
    return {
        "total": F.lit(1.0),
        "sum_u": u,
        "sum_v": v,
        "sum_uu": u * u,
        "sum_uv": u * v,
        "sum_vv": v * v,
    }


def _fit_from_sums(sums: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    covariance_terms = {
        a + b: F.expr(f"total * sum_{a}{b} - sum_{a} * sum_{b}")
        for a, b in ("uu", "uv", "vv")
    }
    return (
        sums.withColumns(covariance_terms)
        .withColumn("rise", F.try_divide("uv", "uu"))
        .selectExpr(
            *passthrough_columns,
            "n",
            "rise * y_unit / x_unit AS slope",
            "y_low + (sum_v / total - rise * (sum_u / total + x_low / x_unit)) * y_unit AS intercept",
            "if(rise * uv >= vv, 1, rise * uv / vv) AS r_squared",
        )
    )


def _unit(values: Column) -> Column:
    """Return a power of two near the largest magnitude. Scaling by it is exact and keeps squares from overflowing."""
    max_magnitude = F.greatest(F.abs(F.array_min(values)), F.abs(F.array_max(values)))
    return F.coalesce(F.pow(2.0, F.rint(F.log2(max_magnitude) * 0.99)), F.lit(1.0))
