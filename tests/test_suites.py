import numpy as np
import pytest

from perfdelta.plans import suites
from perfdelta.plans.suites.arithmetic import build_arithmetic_suite_request
from perfdelta.plans.suites.lookups import (
    UnknownTestError,
    get_benchmark_test_ids,
    get_test_specs,
)
from perfdelta.plans.suites.watching import watched_paths
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.store import StagedBatch, Store
from tests.support import (
    assert_same_rows,
    make_suite_tables,
    result,
    collect_rows,
    snapshot_tables,
    collect_sorted_values,
    write_catalog,
)

SUITE_TABLES = (
    "benchmarks",
    "bench_functions",
    "tests",
    "repo_files",
    "benchmark_files",
    "refused_requests",
)


@pytest.fixture(scope="module")
def requested(spark, tmp_path_factory):
    (request,) = collect_rows(
        build_arithmetic_suite_request(spark, ["old.c", "new.c", "new.c"])
    )
    conflicting_request = request | dict(
        request_id=2, name="other", watched_paths=["refused.c"]
    )
    files = [dict(id=4, file_path="old.c")]
    tables = make_suite_tables(2) | dict(
        suite_requests=[request, conflicting_request], repo_files=files
    )
    return write_catalog(tmp_path_factory.mktemp("asked"), **tables)


@pytest.fixture(scope="module")
def installed(spark, requested, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("installed"))
    statuses = collect_sorted_values(
        suites.install_suites(spark, requested, target_dir),
        "request_id",
        "status",
        "n_tests",
    )
    assert statuses == [(1, "installed", 1275), (2, "function_exists", None)]
    return target_dir


def test_install_creates_all_suite_tests(spark, installed):
    catalog = Catalog(spark, installed)
    specs_df = get_test_specs(catalog).filter("benchmark_name = 'numeric'")
    counts_by_function = dict(specs_df.groupBy("function_name").count().collect())
    assert counts_by_function == {
        "numeric_add": 408,
        "numeric_mul": 411,
        "numeric_div": 408,
        "numeric_sqrt": 48,
    }
    assert specs_df.select("function_id", "x", "y").distinct().count() == 427
    assert [
        row.test_id for row in get_benchmark_test_ids(catalog, "numeric").collect()
    ] == list(range(3, 1278))


def test_rejected_request_writes_only_quarantine_record(spark, installed):
    catalog = Catalog(spark, installed)
    assert collect_sorted_values(
        catalog["refused_requests"], "request_id", "reason"
    ) == [(2, "function_exists")]
    assert collect_sorted_values(catalog["benchmarks"], "id", "name") == [
        (1, "suite"),
        (2, "numeric"),
    ]
    assert collect_sorted_values(catalog["repo_files"], "id", "file_path") == [
        (4, "old.c"),
        (5, "new.c"),
    ]
    assert collect_sorted_values(
        catalog["benchmark_files"], "id", "benchmark_id", "file_id"
    ) == [(1, 2, 4), (2, 2, 5), (3, 2, 5)]


def test_interrupted_install_resumes_without_duplicates(
    spark, requested, installed, target, monkeypatch
):
    original_append_to = StagedBatch.append_to

    def fail_after_partial_append(batch, _):
        original_append_to(batch, ["bench_functions"])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedBatch, "append_to", fail_after_partial_append)
        suites.install_suites(spark, requested, target)
    assert "installed" not in collect_sorted_values(
        suites.install_suites(spark, requested, target), "status"
    )
    assert snapshot_tables(spark, target, *SUITE_TABLES) == snapshot_tables(
        spark, installed, *SUITE_TABLES
    )


def test_grid_ids_are_new_and_seeds_are_uniform_and_deterministic(spark, sample):
    columns = ("test_id", "seed_value", "x", "y")
    first_run, second_run = (
        collect_sorted_values(suites.build_test_grids(spark, sample), *columns)
        for _ in range(2)
    )
    assert first_run == second_run
    ids, seeds, *_ = zip(*first_run)
    assert len(set(ids)) == len(set(seeds)) == len(first_run)
    assert min(ids) > max(collect_sorted_values(Catalog(spark, sample)["tests"], "id"))
    assert -1 <= min(seeds) and max(seeds) < 1
    assert np.abs(np.sort(seeds) - np.linspace(-1, 1, len(seeds))).max() < 0.05


def test_register_watched_files_updates_watched_paths_idempotently(spark, odd, target):
    watched_files = collect_rows(suites.register_watched_files(spark, odd, target))
    store = Store(spark, odd, target)
    assert store["benchmark_files"].count() == sum(
        row["n_stored"] + row["n_added"] for row in watched_files
    )
    assert_same_rows(watched_files, watched_paths(store))
    assert set(collect_sorted_values(store["refused_requests"], "reason")) == {
        "unknown_suite"
    }

    before = snapshot_tables(
        spark, target, "benchmark_files", "repo_files", "refused_requests"
    )
    suites.register_watched_files(spark, odd, target)
    assert snapshot_tables(spark, target, *before) == before


def test_strict_specs_raise_only_on_unknown_test(spark, odd, requested):
    assert suites.suite_test_specs(spark, requested, strict=True).count() == 2
    with pytest.raises(UnknownTestError, match="test 12 "):
        suites.suite_test_specs(spark, odd, strict=True)


def test_builtin_suite_installs_via_option_without_reusing_ids_from_orphaned_results(
    spark, tmp_path, target
):
    source = write_catalog(
        tmp_path,
        results=[result(1, 1, test_id=40, benchmark_id=7)],
        **make_suite_tables(1)
    )
    installed_df = suites.install_suites(
        spark, source, target, arithmetic_paths="a.c,b.c"
    )
    assert collect_sorted_values(
        installed_df, "benchmark_id", "n_watched", "n_tests"
    ) == [(8, 2, 1275)]
    assert collect_sorted_values(Catalog(spark, target)["tests"], "id") == [
        1,
        *range(41, 1316),
    ]
