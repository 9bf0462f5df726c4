"""Measurement planning: affected commits, work lists, coverage progress and backlog."""

from perfdelta.plans.planning.backlog import (
    coverage_progress,
    remaining_cycles,
    slot_coverage,
)
from perfdelta.plans.planning.impact import commits_to_measure, incoming_commit_impact
from perfdelta.plans.planning.work_lists import plan_next_cycle, system_work_list

__all__ = [
    "commits_to_measure",
    "coverage_progress",
    "incoming_commit_impact",
    "plan_next_cycle",
    "remaining_cycles",
    "slot_coverage",
    "system_work_list",
]
