"""Usage metrics over all stored results: machine time, coverage and timing quantiles."""

from perfdelta.plans.usage.accounting import (
    approx_distinct_coverage,
    approx_slope_quantiles,
    machine_time_rollup,
)

__all__ = [
    "approx_distinct_coverage",
    "approx_slope_quantiles",
    "machine_time_rollup",
]
