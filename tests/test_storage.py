from pathlib import Path
from types import SimpleNamespace

import pytest

from perfdelta.plans.audit import catalog_key_audit
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.changelog import ChangeLog
from perfdelta.sources.folders import CHECKPOINT_DIR_CONF, get_shared_root
from perfdelta.sources.store import Store
from tests.support import (
    make_commit_chain,
    commit_hash,
    result,
    collect_sorted_values,
    write_catalog,
    write_table,
)


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_stub_session("yarn", {CHECKPOINT_DIR_CONF: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_shared_root(make_stub_session("yarn", {}))


def test_uncommitted_table_version_is_neither_read_nor_deleted(spark, tmp_path):
    catalog_dir = write_catalog(tmp_path, commits=make_commit_chain(2))
    (tmp_path / "commits.v2.parquet").mkdir()
    write_table(
        tmp_path / "commits.v2.parquet/part-0.parquet", "commits", make_commit_chain(1)
    )
    store = Store(spark, catalog_dir, catalog_dir)
    assert collect_sorted_values(store["commits"], "id") == [1, 2]
    store.replace("commits", store["commits"].filter("id = 2"))
    assert collect_sorted_values(Catalog(spark, catalog_dir)["commits"], "id") == [2]
    assert len(list(tmp_path.glob("commits.*"))) == 3


def test_stale_task_files_from_killed_append_are_not_committed(spark, tmp_path, target):
    store = Store(
        spark, write_catalog(tmp_path / "source", commits=make_commit_chain(1)), target
    )
    store.carry_over("commits")
    stale_task_dir = Path(target, "commits.parquet/_temporary/0/task_0_0000_m_000000")
    stale_task_dir.mkdir(parents=True)
    write_table(stale_task_dir / "part-0.parquet", "commits", make_commit_chain(2)[1:])
    store.append(
        "commits",
        Catalog(spark, write_catalog(tmp_path / "more", commits=make_commit_chain(2)))[
            "commits"
        ],
    )
    assert collect_sorted_values(store["commits"], "id") == [1, 2]


def test_append_does_not_copy_existing_results(spark, tmp_path):
    catalog_dirs = [
        write_catalog(tmp_path / "with space", results=[result(1, 1)]),
        str(tmp_path / "b"),
        str(tmp_path / "c"),
    ]
    for commit, (source, target) in enumerate(zip(catalog_dirs, catalog_dirs[1:]), 2):
        new_results_df = Catalog(
            spark,
            write_catalog(tmp_path / f"more{commit}", results=[result(commit, 1)]),
        )["results"]
        Store(spark, source, target).append("results", new_results_df)
        assert collect_sorted_values(
            spark.read.parquet(f"{target}/results.added.parquet"), "commit_id"
        ) == [commit]
        assert not Path(target, "results.parquet").exists()
    assert collect_sorted_values(
        Catalog(spark, catalog_dirs[-1])["results"], "commit_id"
    ) == [1, 2, 3]


def test_catalog_is_relocatable_after_in_place_append(spark, tmp_path):
    catalog_dir = write_catalog(tmp_path / "here", results=[result(1, 1)])
    new_results_df = Catalog(
        spark, write_catalog(tmp_path / "more", results=[result(2, 1)])
    )["results"]
    Store(spark, catalog_dir, catalog_dir).append("results", new_results_df)
    moved_dir = Path(catalog_dir).rename(tmp_path / "there")
    assert collect_sorted_values(
        Catalog(spark, str(moved_dir))["results"], "commit_id"
    ) == [1, 2]


def test_partitioning_preserves_arbitrary_system_ids(spark, tmp_path, target):
    system_ids = ["", " ", "007", "A", "a", "a/b=c%"]
    source = write_catalog(
        tmp_path / "source",
        results=[result(1, 1, system_config_id=system_id) for system_id in system_ids],
    )
    Store(spark, source, target).carry_over("results")
    assert (
        collect_sorted_values(Catalog(spark, target)["results"], "system_config_id")
        == system_ids
    )


def test_change_log_reads_only_latest_epoch(spark, target):
    schema = "key int, value string"
    log = ChangeLog(spark, target, schema, ["key"], batches_per_epoch=2)
    batches = {0: [(1, "a"), (None, "b")], 1: [(1, "c"), (2, "d")], 5: [(None, "e")]}
    for batch_id in (0, 1, 5, 5):
        log.upsert(batch_id, spark.createDataFrame(batches[batch_id], schema))
    assert collect_sorted_values(log.read(), "key", "value") == [
        (1, "c"),
        (2, "d"),
        (None, "e"),
    ]
    assert all("epoch=1" in path for path in log.read().inputFiles())


def test_change_log_skips_committed_batches_and_does_not_compact_for_small_batches(
    spark, target
):
    log = ChangeLog(spark, target, "id bigint, value int", ["id"], batches_per_epoch=2)
    log.upsert(0, spark.range(50_000).selectExpr("id", "0 AS value"))
    for batch_id, value in [(1, 1), (2, 2), (3, 3), (3, -1), (1, -1)]:
        log.upsert(batch_id, spark.range(1).selectExpr("id", f"{value} AS value"))
    assert collect_sorted_values(log.read().filter("value != 0"), "id", "value") == [
        (0, 3)
    ]
    assert spark.read.parquet(target).count() == 50_003


def test_key_audit_finds_duplicate_single_column_and_composite_keys(spark, tmp_path):
    commits = [*make_commit_chain(2), dict(id=3, commit_hash=commit_hash(1))]
    commit_files = [dict(commit_id=1, file_id=7)] * 3 + [dict(commit_id=1, file_id=8)]
    violations_df = catalog_key_audit(
        spark, write_catalog(tmp_path, commits=commits, commit_files=commit_files)
    ).dropna()
    assert sorted(violations_df.collect()) == [
        ("commit_files", "commit_id, file_id", 1, 2, "1, 7"),
        ("commits", "commit_hash", 1, 1, commit_hash(1)),
    ]
