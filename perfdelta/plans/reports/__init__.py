"""User-facing reports: comparisons of each commit with its parent, and the underlying results."""

from perfdelta.plans.reports.loading import load_catalog
from perfdelta.plans.reports.regressions import (
    regression_report,
    results_detail,
    top_change_per_commit,
)
from perfdelta.plans.reports.statistics import (
    cell_stats,
    change_scores,
    refresh_cell_stats,
)

__all__ = [
    "cell_stats",
    "change_scores",
    "load_catalog",
    "refresh_cell_stats",
    "regression_report",
    "results_detail",
    "top_change_per_commit",
]
