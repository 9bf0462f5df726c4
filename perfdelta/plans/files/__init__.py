"""File-level analyses that identify performance-sensitive files and watch list candidates."""

from perfdelta.plans.files.blame import file_regression_blame
from perfdelta.plans.files.watch_lists import (
    approx_hot_files,
    cochange_groups,
    watch_coverage_by_folder,
    watch_list_suggestions,
)

__all__ = [
    "approx_hot_files",
    "cochange_groups",
    "file_regression_blame",
    "watch_coverage_by_folder",
    "watch_list_suggestions",
]
