"""Models fitted to historical measurements to prioritise the most informative benchmark runs."""

from perfdelta.plans.models.budget import allocate_measurement_budget
from perfdelta.plans.models.disturbance import disturbed_run_scores
from perfdelta.plans.models.patterns import cluster_change_patterns
from perfdelta.plans.models.risk import change_risk_model
from perfdelta.plans.models.timings import predict_unmeasured_systems, runtime_model

__all__ = [
    "allocate_measurement_budget",
    "change_risk_model",
    "cluster_change_patterns",
    "disturbed_run_scores",
    "predict_unmeasured_systems",
    "runtime_model",
]
