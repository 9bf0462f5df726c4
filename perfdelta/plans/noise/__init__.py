"""Measurement reliability analyses: noise within cells and differences between machines."""

from perfdelta.plans.noise.machines import (
    identical_binary_changes,
    system_drift,
    system_noise_ranking,
    system_speed_ratios,
)
from perfdelta.plans.noise.within_cells import (
    balanced_result_sample,
    replica_effects,
    slope_outliers,
)

__all__ = [
    "balanced_result_sample",
    "identical_binary_changes",
    "replica_effects",
    "slope_outliers",
    "system_drift",
    "system_noise_ranking",
    "system_speed_ratios",
]
