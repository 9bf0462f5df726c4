"""Jobs that define benchmark suites, including their functions, watched files and test grids."""

from perfdelta.plans.suites.grids import build_test_grids, size_series
from perfdelta.plans.suites.installing import install_suites
from perfdelta.plans.suites.lookups import resolve_catalog_names, suite_test_specs
from perfdelta.plans.suites.watching import register_watched_files

__all__ = [
    "build_test_grids",
    "install_suites",
    "register_watched_files",
    "resolve_catalog_names",
    "size_series",
    "suite_test_specs",
]
