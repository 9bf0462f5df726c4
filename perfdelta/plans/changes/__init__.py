"""Analyze changes between commits and their parents: verdicts, scope and statistical significance."""

from perfdelta.plans.changes.backtest import backtest_result_target
from perfdelta.plans.changes.significance import (
    bootstrap_change_intervals,
    false_discovery_control,
    rank_test_changes,
)
from perfdelta.plans.changes.verdicts import (
    change_by_size,
    commit_verdicts,
    cross_system_agreement,
    report_blind_spots,
    smoke_test_selection,
)

__all__ = [
    "backtest_result_target",
    "bootstrap_change_intervals",
    "change_by_size",
    "commit_verdicts",
    "cross_system_agreement",
    "false_discovery_control",
    "rank_test_changes",
    "report_blind_spots",
    "smoke_test_selection",
]
