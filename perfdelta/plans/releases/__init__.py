"""Release analyses: comparisons between arbitrary commits and the performance impact of each release."""

from perfdelta.plans.releases.comparisons import compare_two_commits
from perfdelta.plans.releases.notes import release_speed_notes

__all__ = ["compare_two_commits", "release_speed_notes"]
