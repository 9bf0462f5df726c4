"""Data quality audits, mostly for constraints that a database would enforce but Parquet does not."""

from perfdelta.plans.audit.integrity import (
    catalog_key_audit,
    duplicate_keys,
    invalid_rows,
    orphan_references,
)
from perfdelta.plans.audit.results import misfiled_results, refit_stored_results

__all__ = [
    "catalog_key_audit",
    "duplicate_keys",
    "invalid_rows",
    "misfiled_results",
    "orphan_references",
    "refit_stored_results",
]
