import json
import uuid
from collections import Counter

import pytest

from perfdelta.operators.line_fit import fit_lines
from perfdelta.plans import planning, runners
from perfdelta.plans.runners.systems import PROFILE_COLUMNS
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.store import Store
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    at,
    commit_hash,
    make_required_commit_tables,
    result,
    collect_rows,
    make_run_message,
    run_sql,
    snapshot_tables,
    small_task_session_settings,
    collect_sorted_values,
    write_catalog,
)

CYCLE_TABLES = (
    "system_configs",
    "compilations",
    "tests",
    "results",
    "rejected_runs",
    "rejected_builds",
    "changed_answers",
    "work_lists",
    "first_work_list",
)


def documents(system: dict):
    try:
        return json.loads(system["cpu_info"]), json.loads(system["os_info"])
    except ValueError:
        return system["id"]


@pytest.fixture(params=["sample", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_line_fit_is_exact_order_independent_and_numerically_stable(spark):
    samples = [
        ([1.0, 2.0, 4.0, 8.0], [5.0, 7.0, 11.0, 19.0]),
        ([1.0, 2.0, 3.0], [0.1, 0.1, 0.1]),
        ([0.1, 0.7, 0.3, 1e5], [0.3, 0.2, 9.1, 4.4]),
        ([1e5, 0.3, 0.1, 0.7], [4.4, 9.1, 0.3, 0.2]),
        ([1e300, 2e300], [1e300, 4e300]),
        ([1e9, 1e9 + 1, 1e9 + 2], [1e-300, 2e-300, 3e-300]),
    ]
    rows = [(sample_id, x, y) for sample_id, (x, y) in enumerate(samples)]
    fitted_df = fit_lines(
        spark.createDataFrame(rows, "id int, x array<double>, y array<double>"), "id"
    ).orderBy("id")
    line, flat, ordered, shuffled, huge, tiny = map(
        tuple, fitted_df.select("slope", "intercept", "r_squared").collect()
    )
    assert (line, flat, ordered) == ((2, 3, 1), (0, 0.1, 1), shuffled)
    assert huge == pytest.approx((3, -2e300, 1))
    assert (tiny[0] * 1e300, tiny[2]) == pytest.approx((1, 1))


def test_every_run_is_stored_or_quarantined_exactly_once(spark, odd, target):
    for _ in range(2):
        valid_rows = collect_rows(runners.ingest_measurements(spark, odd, target))
    before, after = (
        snapshot_tables(spark, catalog_dir, "results")["results"]
        for catalog_dir in (odd, target)
    )
    assert set(before) < set(after) and len(after) == len(before) + len(valid_rows)
    assert len({uuid.UUID(row["id"]) for row in valid_rows}) == len(valid_rows)

    rejected_rows = collect_rows(Catalog(spark, target)["rejected_runs"])
    run_messages = run_sql(
        odd, "SELECT DISTINCT message_key FROM runner_feed WHERE kind = 'run'"
    )
    assert collect_sorted_values(
        valid_rows + rejected_rows, "message_key"
    ) == collect_sorted_values(run_messages, "message_key")
    assert {"unknown_test_id", "null_ended_at", "bad_measure_type", "bad_sample"} < {
        row["reason"] for row in rejected_rows
    }


def test_hosts_are_matched_on_parsed_json_and_registered_once(spark, source, target):
    existing_systems = run_sql(source, "FROM system_configs")
    defaults = dict.fromkeys(
        ["arch", "os_name", "kernel_version", "os_version"], "<unknown>"
    ) | {"cores": 0}
    profile_counts = Counter()
    for message in run_sql(
        source, "SELECT DISTINCT message_key, host FROM runner_feed WHERE kind = 'host'"
    ):
        non_null_fields = {
            field: value
            for field, value in (message["host"] or {}).items()
            if value is not None
        }
        profile_counts[
            tuple((defaults | non_null_fields).get(field) for field in PROFILE_COLUMNS)
        ] += 1

    hosts = collect_rows(runners.register_hosts(spark, source, target))
    target_systems = {
        system["id"]: system
        for system in collect_rows(Catalog(spark, target)["system_configs"])
    }
    assert {
        tuple(host[field] for field in PROFILE_COLUMNS): host["n_messages"]
        for host in hosts
    } == profile_counts
    for host in hosts:
        cpu_info = {
            field: host[field] for field in ("arch", "cores", "vendor_id", "brand")
        }
        expected_docs = cpu_info, {"name": host["os_name"]} | {
            field: host[field] for field in ("kernel_version", "os_version")
        }
        matching_ids = [
            system["id"]
            for system in existing_systems
            if documents(system) == expected_docs
        ]
        assert host["stored_id"] == min(matching_ids, default=None)
        assert documents(target_systems[host["system_config_id"]]) == expected_docs
    assert all(target_systems[system["id"]] == system for system in existing_systems)
    assert len(target_systems) == len(existing_systems) + sum(
        host["stored_id"] is None for host in hosts
    )

    assert collect_sorted_values(
        runners.register_hosts(spark, source, target), "stored_id"
    ) == collect_sorted_values(hosts, "system_config_id")
    assert Catalog(spark, target)["system_configs"].count() == len(target_systems)


def test_merging_duplicate_systems_remaps_results_to_canonical_id(
    spark, source, target
):
    systems = run_sql(source, "FROM system_configs ORDER BY created_at, id")
    canonical_ids = {
        a["id"]: next(b["id"] for b in systems if documents(a) == documents(b))
        for a in systems
    }
    results = collect_sorted_values(
        run_sql(source, "SELECT id, system_config_id FROM results"),
        "id",
        "system_config_id",
    )
    remapped = [
        (result_id, canonical_ids.get(system_id, system_id))
        for result_id, system_id in results
    ]
    before, after = (
        Counter(system_id for _, system_id in rows) for rows in (results, remapped)
    )
    assert before != after

    assert_same_rows(
        runners.merge_duplicate_systems(spark, source, target),
        [
            dict(
                system_config_id=system_id,
                canonical_id=canonical_id,
                n_results_before=before[system_id],
                n_results_after=after[system_id],
            )
            for system_id, canonical_id in canonical_ids.items()
        ],
    )
    assert (
        collect_sorted_values(
            Catalog(spark, target)["results"], "id", "system_config_id"
        )
        == remapped
    )
    assert dict(Catalog(spark, target)["system_aliases"].collect()) == canonical_ids


def test_record_build_digests_is_idempotent(spark, odd, target):
    merged_df = runners.record_build_digests(spark, odd, target)
    target_catalog = Catalog(spark, target)
    assert_same_rows(merged_df, target_catalog["compilations"])
    location = target_catalog.location("compilations")
    assert "inserted" not in collect_sorted_values(
        runners.record_build_digests(spark, odd, target), "action"
    )
    assert target_catalog.location("compilations") == location


def test_measurement_cycle_is_idempotent_on_retry(spark, odd, tmp_path, monkeypatch):
    reference_dir = str(tmp_path / "undisturbed")
    retry_dir = str(tmp_path / "disturbed")
    summary = collect_rows(runners.measurement_cycle(spark, odd, reference_dir))
    original_replace = Store.replace

    def fail_on_work_lists(store, name, df):
        if name == "work_lists":
            raise InterruptedError
        original_replace(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "replace", fail_on_work_lists)
        runners.measurement_cycle(spark, odd, retry_dir)
    assert_same_rows(runners.measurement_cycle(spark, odd, retry_dir), summary)
    assert snapshot_tables(spark, retry_dir, *CYCLE_TABLES) == snapshot_tables(
        spark, reference_dir, *CYCLE_TABLES
    )

    store = Store(spark, odd, reference_dir)
    planned_rows = collect_rows(
        planning.plan_next_cycle(spark, {name: store[name] for name in INPUT_TABLES})
    )
    work_list_sizes = {row["system_config_id"]: row["n_next"] for row in summary}
    new_system_id = next(
        row["system_config_id"]
        for row in planned_rows
        if row["system_config_id"] not in work_list_sizes
    )
    assert (
        Counter(collect_sorted_values(store["work_lists"], "system_config_id"))
        == work_list_sizes
    )
    assert_same_rows(
        [row for row in planned_rows if row["system_config_id"] in work_list_sizes],
        store["work_lists"],
    )
    first_work_list_df = store["first_work_list"].drop("run_order")
    assert_same_rows(
        [row for row in planned_rows if row["system_config_id"] == new_system_id],
        first_work_list_df,
    )


def test_cycle_distinguishes_new_systems_from_those_registered_by_another_job(
    spark, tmp_path, target
):
    def make_host_message(name):
        return dict(message_key=name, kind="host", sent_at=at(), host=dict(brand=name))

    def write_feed_catalog(name, *feed):
        return write_catalog(
            tmp_path / name, runner_feed=list(feed), **make_required_commit_tables(2, 1)
        )

    hosts = [
        make_host_message("earlier"),
        make_host_message("busy"),
        make_host_message("idle"),
    ]
    ids = dict(
        collect_sorted_values(
            runners.register_hosts(spark, write_feed_catalog("trial", *hosts)),
            "brand",
            "system_config_id",
        )
    )
    runners.register_hosts(spark, write_feed_catalog("before", hosts[0]), target)
    source = write_feed_catalog(
        "cycle", *hosts, make_run_message("run", 1, system_config_id=ids["busy"])
    )
    summary_df = runners.measurement_cycle(spark, source, target, commit_hash(1))
    assert dict(collect_sorted_values(summary_df, "system_config_id", "n_next")) == {
        "s": 2,
        ids["earlier"]: 2,
    }
    target_catalog = Catalog(spark, target)
    assert Counter(
        collect_sorted_values(target_catalog["work_lists"], "system_config_id")
    ) == {"s": 2, ids["earlier"]: 2, ids["busy"]: 1}
    assert collect_sorted_values(target_catalog["first_work_list"], "commit_id") == [
        1,
        2,
    ]


def test_expiry_recovers_from_failure_and_handles_new_results_and_rebuilds(
    spark, tmp_path, target, monkeypatch
):
    def run_expiry(step, current_hash, *result_ids):
        source = write_catalog(
            tmp_path / step,
            results=[result(1, 1, id=result_id) for result_id in result_ids],
            result_builds=[
                dict(result_id=result_id, executable_hash=result_id[0])
                for result_id in result_ids
                if result_id != "untraced"
            ],
            compilations=[
                dict(system_config_id="s", commit_id=1, executable_hash=current_hash)
            ]
            * 2,
        )
        expired_df = runners.expire_superseded_results(spark, source, target)
        expired_rows = collect_sorted_values(
            expired_df, "result_id", "current_hash", "n_left"
        )
        return expired_rows, collect_sorted_values(
            Catalog(spark, target)["results"], "id"
        )

    def fail_on_results(store, name, df, original_replace=Store.replace):
        if name == "results":
            raise InterruptedError
        original_replace(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "replace", fail_on_results)
        run_expiry("stopped", "b", "a1", "b1", "untraced")
    assert run_expiry("restarted", "b", "a1", "b1", "untraced") == (
        [("a1", "b", 2)],
        ["b1", "untraced"],
    )
    after_revert = run_expiry("returned", "a", "a1", "b1", "untraced", "a2", "b2")
    assert after_revert == ([("b1", "a", 3), ("b2", "a", 3)], ["a1", "a2", "untraced"])
    assert (
        collect_sorted_values(Catalog(spark, target)["superseded_results"], "y")
        == [[1, 2]] * 2
    )


def test_expiry_archives_full_rows_and_compares_digests_as_strings(
    spark, tmp_path, target
):
    # All digests, including the malformed ones, are synthetic test data.
    stale_hashes = {
        "other": "0abd",
        "upper": "0ABC",
        "short": "abc",
        "empty": "",
        "text": "né",
        "shared": "ff",
    }
    measured_hashes = stale_hashes | {"same": "0abc", "unknown": None}
    results = [
        result(1, n + 0.5, id=result_id)
        for n, result_id in enumerate([*measured_hashes, "untraced", None])
    ]
    results.append(result(2, 1.0, id="shared"))
    source = write_catalog(
        tmp_path / "source",
        results=results,
        result_builds=[
            dict(result_id=result_id, executable_hash=digest)
            for result_id, digest in measured_hashes.items()
        ]
        * 2,
        compilations=[dict(system_config_id="s", commit_id=1, executable_hash="0abc")],
    )
    with small_task_session_settings(spark, 3):
        expired_df = runners.expire_superseded_results(spark, source, target)
    assert collect_sorted_values(expired_df, "commit_id", "n_left") == [(1, 4)] * 6 + [
        (2, 0)
    ]
    target_catalog = Catalog(spark, target)
    stale_rows = [row for row in results if row["id"] in stale_hashes]
    assert_same_rows(
        target_catalog["results"], [row for row in results if row not in stale_rows]
    )
    expected_superseded = [
        row | dict(measured_hash=stale_hashes[row["id"]], current_hash="0abc")
        for row in stale_rows
    ]
    assert_same_rows(target_catalog["superseded_results"], expected_superseded)
    target_catalog.check_schema("results")


def test_expiry_does_not_lose_results_with_null_system_or_commit_id(
    spark, tmp_path, target
):
    builds = [("s", 1), ("s", None), (None, 1), (None, None)]
    source = write_catalog(
        tmp_path / "source",
        results=[
            result(n, 1, id=result_id, system_config_id=system_id)
            for result_id in ("old", "new")
            for system_id, n in builds
        ],
        result_builds=[
            dict(result_id=result_id, executable_hash=result_id)
            for result_id in ("old", "new")
        ],
        compilations=[dict(system_config_id="s", commit_id=1, executable_hash="new")],
    )
    expired_df = runners.expire_superseded_results(spark, source, target)
    assert collect_sorted_values(
        expired_df, "result_id", "system_config_id", "commit_id", "n_left"
    ) == [("old", *build, int(build == ("s", 1))) for build in builds]
    assert (
        collect_sorted_values(Catalog(spark, target)["results"], "id", "commit_id")
        == [("new", 1)] * 2 + [("new", None)] * 2
    )
