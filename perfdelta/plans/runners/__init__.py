"""Ingestion of runner data: host descriptions, builds and measurements."""

from perfdelta.plans.runners.builds import (
    digest_artifact_files,
    plan_rebuilds,
    record_build_digests,
    run_build_provenance,
)
from perfdelta.plans.runners.cycle import measurement_cycle
from perfdelta.plans.runners.expiry import expire_superseded_results
from perfdelta.plans.runners.measurements import fit_measurements, ingest_measurements
from perfdelta.plans.runners.systems import merge_duplicate_systems, register_hosts

__all__ = [
    "digest_artifact_files",
    "expire_superseded_results",
    "fit_measurements",
    "ingest_measurements",
    "measurement_cycle",
    "merge_duplicate_systems",
    "plan_rebuilds",
    "record_build_digests",
    "register_hosts",
    "run_build_provenance",
]
