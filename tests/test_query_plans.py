"""Test the physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from perfdelta.plans import audit, changes, noise, planning, reports, runners, trends
from perfdelta.plans.changes import backtest, significance
from perfdelta.plans.reports.regressions import register_views
from perfdelta.plans.runners import builds
from perfdelta.plans.runners.measurements import fit_and_validate_runs
from perfdelta.settings import ROWS_PER_TASK_CONF
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.store import Store
from tests.support import (
    make_commit_chain,
    make_suite_tables,
    result,
    session_settings,
    small_task_session_settings,
    collect_sorted_values,
    write_catalog,
)


def get_final_plan(spark, df, capsys) -> str:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        df.collect()
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def find_results_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*/results\.parquet.*", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.regression_report,
        reports.top_change_per_commit,
        reports.change_scores,
        changes.commit_verdicts,
        changes.change_by_size,
        changes.cross_system_agreement,
        changes.report_blind_spots,
        noise.identical_binary_changes,
        planning.coverage_progress,
        audit.orphan_references,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_scanned_once_with_samples_pruned_and_no_python_udfs(
    spark, sample, capsys, job
):
    plan = get_final_plan(spark, job(spark, sample), capsys)
    (scan,) = find_results_scans(plan)
    assert "array<double>" not in scan
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_report_codegen_stays_below_jit_method_size_limit(spark, sample, capsys):
    report_df = reports.regression_report(spark, sample)
    report_df.collect()
    report_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_filters_are_pushed_down_to_scan(spark, sample, capsys):
    (scan,) = find_results_scans(
        get_final_plan(spark, trends.drift_since_baseline(spark, sample), capsys)
    )
    assert (
        "EqualTo(measure_type,time)" in scan and "GreaterThanOrEqual(commit_id," in scan
    )


def test_single_system_report_uses_partition_pruning(spark, sample, target, capsys):
    store = Store(spark, sample, target)
    store.carry_over("results")
    system = store["results"].first().system_config_id
    report_df = reports.regression_report(
        spark, {name: store[name] for name in store.stored_tables()}
    )
    (scan,) = find_results_scans(
        get_final_plan(
            spark, report_df.where(report_df.system_config_id == system), capsys
        )
    )
    assert re.search(rf"PartitionFilters: \[[^]]*{system}", scan)


@pytest.fixture
def half_at_one_commit(spark, sample):
    catalog = Catalog(spark, sample)
    skewed_df = (
        catalog["results"]
        .withColumn("commit_id", F.expr("if(id < '8', 1, commit_id)"))
        .repartition(8)
    )
    return {name: catalog[name] for name in catalog.stored_tables()} | {
        "results": skewed_df
    }


def test_detail_job_salts_skewed_commit(spark, half_at_one_commit):
    with small_task_session_settings(spark, 500), session_settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        detail_df = reports.results_detail(spark, half_at_one_commit)
        partition_sizes = collect_sorted_values(
            detail_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_detail_view_uses_aqe_skew_join_for_skewed_commit(
    spark, half_at_one_commit, capsys
):
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "40k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_threshold_settings):
        register_views(spark, half_at_one_commit)
        assert "skew=true" in get_final_plan(
            spark, spark.table("results_detail"), capsys
        )


def test_linear_fit_uses_whole_stage_codegen_and_one_shuffle(spark, sample, capsys):
    plan = get_final_plan(spark, runners.fit_measurements(spark, sample), capsys)
    assert plan.count("Exchange") == 1
    assert not re.search(r"- (Project|Generate|\w*Aggregate)", plan)


def test_stored_results_are_refitted_without_a_shuffle(spark, sample, capsys):
    plan = get_final_plan(spark, audit.refit_stored_results(spark, sample), capsys)
    assert "Exchange" not in plan and plan.count("aggregate(") == 1


def test_run_ingestion_uses_one_scan_and_one_shuffle(spark, sample, capsys):
    catalog = Catalog(spark, sample)
    plan = get_final_plan(
        spark, fit_and_validate_runs(catalog["runner_feed"], catalog), capsys
    )
    assert (
        plan.count("runner_feed.parquet")
        == plan.count("Exchange hashpartitioning")
        == 1
    )


def test_executables_are_archived_without_a_shuffle(spark, sample, capsys, monkeypatch):
    archived_dfs = []
    monkeypatch.setattr(
        builds,
        "write_artifacts",
        lambda files_df, output_dir: archived_dfs.append(files_df),
    )
    runners.digest_artifact_files(spark, sample)
    assert "Exchange" not in get_final_plan(spark, *archived_dfs, capsys)


def test_retained_results_are_shuffled_once_regardless_of_expired_count(
    spark, sample, target, capsys, monkeypatch
):
    plans = {}

    def explain_and_write(writer, path, write=DataFrameWriter.parquet, **options):
        writer._df.explain("formatted")
        plans[path.rpartition("/")[2]] = capsys.readouterr().out
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with small_task_session_settings(spark, 5000):
        runners.expire_superseded_results(spark, sample, target)
    for table in ("results.parquet", "superseded_results.parquet"):
        assert len(re.findall(r"\) Exchange\nInput .* y#", plans[table])) == 1
    assert "BroadcastHashJoin LeftSemi" in plans["superseded_results.parquet"]


@pytest.mark.parametrize("task_rows", [None, 5000])
def test_expiry_scans_results_once_to_count_once_to_classify_and_once_per_output(
    spark, sample, target, task_rows
):
    catalog = Catalog(spark, sample)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    source = {name: catalog[name] for name in ("result_builds", "compilations")}
    with small_task_session_settings(spark, task_rows):
        runners.expire_superseded_results(
            spark,
            source | {"results": catalog["results"].where(count_rows_udf())},
            target,
        )
    assert rows_read.value == 4 * catalog["results"].count()


def test_backtest_targets_with_identical_results_are_shuffled_as_one_row(
    spark, tmp_path, capsys, monkeypatch
):
    results = [
        result(commit, slope)
        for commit, count in [(1, 2), (2, 3)]
        for slope in range(count)
    ]
    source = write_catalog(
        tmp_path, commits=make_commit_chain(2), results=results, **make_suite_tables(1)
    )
    materialized_dfs = []
    monkeypatch.setattr(
        backtest, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    assert (
        changes.backtest_result_target(spark, source, highest_target=50).count() == 50
    )
    (cells_df,) = materialized_dfs
    assert collect_sorted_values(cells_df, "commit_id", "n") == [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 3),
    ]
    assert not re.search(
        "Exchange hashpartitioning.*target", get_final_plan(spark, cells_df, capsys)
    )


def test_slopes_are_shuffled_once_into_enough_partitions_and_commits_joined_once(
    spark, sample, capsys, monkeypatch
):
    plans = []

    def explain_and_materialize(df, materialize=significance.materialize):
        plans.append(get_final_plan(spark, df, capsys))
        return materialize(df)

    monkeypatch.setattr(significance, "materialize", explain_and_materialize)
    with session_settings(spark, {ROWS_PER_TASK_CONF: 1000}):
        ranking_plan = get_final_plan(
            spark, changes.rank_test_changes(spark, sample), capsys
        )
    assert "Join" not in ranking_plan and ranking_plan.count("Exchange") == 2
    assert (
        int(re.search(r"host#\w+, (\d+)\), REPARTITION_BY_NUM", ranking_plan)[1]) > 20
    )
    commits_plan, slopes_plan = plans
    assert not re.search("Exchange hashpartitioning.*function_id", commits_plan)
    assert "Exchange hashpartitioning" not in slopes_plan
