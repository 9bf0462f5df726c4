"""Jobs over the commit tree. None assumes that ids or timestamps are in topological order."""

from perfdelta.plans.ancestry.inheritance import (
    branch_changes,
    cumulative_suite_change,
    nearest_measured_ancestor,
)
from perfdelta.plans.ancestry.tree import (
    baseline_ancestry,
    branch_fork_points,
    commit_depths,
)

__all__ = [
    "baseline_ancestry",
    "branch_changes",
    "branch_fork_points",
    "commit_depths",
    "cumulative_suite_change",
    "nearest_measured_ancestor",
]
