from itertools import product

import pytest

from perfdelta.plans import planning
from tests.support import (
    make_commit_chain,
    commit_hash,
    group_rows,
    make_suite_tables,
    result,
    collect_rows,
    collect_sorted_values,
    write_catalog,
)

SLOTS = list(product([2, 3, 4, 5], [1, 2]))


def build_commit_history(catalog_dir, results):
    """Write a catalog of six linear commits, where commits 2, 3 and 5 modify the file watched by a two-test suite."""
    return write_catalog(
        catalog_dir,
        commits=make_commit_chain(6),
        repo_files=[dict(id=1, file_path="a.c")],
        commit_files=[dict(commit_id=commit, file_id=1) for commit in (2, 3, 5)],
        system_configs=[dict(id="s")],
        results=results,
        **make_suite_tables(2, ("a.c", "a.c")),
    )


@pytest.mark.parametrize(
    "measured, due",
    [
        pytest.param([], [(*slot, 0) for slot in SLOTS], id="nothing measured"),
        pytest.param(SLOTS[:-1] * 2, [(5, 2, 0)], id="one slot behind"),
        pytest.param(SLOTS + SLOTS[2:], [(2, 1, 1), (2, 2, 1)], id="second pass begun"),
        pytest.param(SLOTS * 3, [], id="target reached"),
    ],
)
def test_schedules_only_least_measured_slots(spark, tmp_path, measured, due):
    results = [result(commit, 1, test) for commit, test in measured] + [
        result(5, 1, 2, system_config_id="other")
    ]
    plan_df = planning.plan_next_cycle(
        spark,
        build_commit_history(tmp_path, results),
        baseline=commit_hash(2),
        target_results=3,
    )
    assert (
        collect_sorted_values(plan_df, "commit_id", "test_id", "count_results") == due
    )


def test_no_commits_to_measure_when_baseline_is_missing(spark, tmp_path):
    assert planning.commits_to_measure(
        spark, build_commit_history(tmp_path, []), baseline="f" * 40
    ).isEmpty()


def test_work_lists_are_ordered_by_commit_and_randomized_by_seed(spark, odd, target):
    plan = collect_rows(planning.plan_next_cycle(spark, odd, target))
    for work_list in group_rows(plan, ["system_config_id"]).values():
        run_orders, commit_ids = zip(
            *collect_sorted_values(work_list, "run_order", "commit_id")
        )
        assert list(run_orders) == list(range(1, len(work_list) + 1))
        assert list(commit_ids) == sorted(commit_ids)

    columns = ("system_config_id", "run_order", "commit_id", "test_id")
    assert collect_sorted_values(
        planning.plan_next_cycle(spark, odd), *columns
    ) == collect_sorted_values(plan, *columns)
    assert collect_sorted_values(
        planning.plan_next_cycle(spark, odd, seed=1), *columns
    ) != collect_sorted_values(plan, *columns)
    partition_df = spark.read.parquet(
        f"{target}/work_lists.parquet/system_config_id=system-1"
    )
    assert partition_df.count() == sum(
        row["system_config_id"] == "system-1" for row in plan
    )


def test_system_work_list_matches_filtered_plan(spark, odd):
    expected_df = (
        planning.plan_next_cycle(spark, odd)
        .filter("system_config_id = 'system-1'")
        .orderBy("run_order")
    )
    assert (
        planning.system_work_list(spark, odd, "system-1").collect()
        == expected_df.collect()
    )
