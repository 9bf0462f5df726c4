"""Trend analyses of each series, ordered by commit id."""

from perfdelta.plans.trends.scaling import scaling_exponents
from perfdelta.plans.trends.series import (
    bisect_ranges,
    change_point_segments,
    drift_since_baseline,
    performance_timeline,
    regression_recovery,
)

__all__ = [
    "bisect_ranges",
    "change_point_segments",
    "drift_since_baseline",
    "performance_timeline",
    "regression_recovery",
    "scaling_exponents",
]
