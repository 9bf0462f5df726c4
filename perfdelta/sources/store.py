"""Write access to a catalog stored as plain Parquet folders. Data is never deleted or overwritten.

Jobs read from a source folder and write to a target folder, which may be the same. Tables are
copy-on-write: the first write copies the existing rows to the target, after which reads use the target
and appends write only new rows. The results table is too large to copy, so its target folder references
the source folder as its base instead. Only one job may write to a target at a time.
"""

import secrets
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from perfdelta.sources.catalog import (
    BASE_MARKER_FILE,
    Catalog,
    Source,
    find_latest_version_path,
    get_next_version_path,
)
from perfdelta.sources.folders import Folder, generate_shared_path
from perfdelta.sources.schemas import TABLES


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class PrepartitionedRows:
    """Rows already balanced across tasks and ordered by the table's partition columns, so writes skip the shuffle."""

    rows: DataFrame


class Store(Catalog):
    """A writable catalog. If ``target`` is omitted, writes go to a new shared folder."""

    def __init__(self, spark: SparkSession, source: Source, target: str | None = None):
        super().__init__(spark, source)
        self.target = Folder(spark, target or generate_shared_path(spark))

    def location(self, name: str) -> str | None:
        return find_latest_version_path(self.target, name) or super().location(name)

    def append(self, name: str, df: DataFrame, among: Column | None = None) -> None:
        """Idempotently append the rows whose key is not already in the table.

        ``among`` is an optional predicate that limits which existing rows are scanned for matching keys.
        """
        spec = TABLES[name]
        df = df.selectExpr(*spec.columns)
        if name not in self:
            self.replace(name, df)
            return
        existing_df = self[name]
        existing_keys_df = (
            existing_df if among is None else existing_df.filter(among)
        ).select(*spec.key)
        new_df = df.join(existing_keys_df, list(spec.key), "left_anti")
        if path := find_latest_version_path(self.target, name):
            self._write(name, new_df, path, "append")
        elif spec.bulky and (base_path := self.location(name)):
            self._write(name, new_df, self._version_based_on(name, base_path), "append")
        elif set(spec.key) == set(spec.columns):
            # For key-only tables, also drop any duplicates inherited from the source.
            self.replace(name, existing_df.unionByName(df).distinct())
        else:
            self.replace(name, existing_df.unionByName(new_df))

    def upsert(self, name: str, df: DataFrame) -> None:
        """Insert or replace rows by key, skipping the write if the target already contains every row of ``df``."""
        spec, existing_df = TABLES[name], self[name]
        df = df.selectExpr(*spec.columns)
        if (
            find_latest_version_path(self.target, name)
            and df.subtract(existing_df).isEmpty()
        ):
            return
        self.replace(
            name,
            existing_df.distinct()
            .join(df, list(spec.key), "left_anti")
            .unionByName(df),
        )

    def carry_over(self, name: str) -> None:
        """Copy the source table to the target unchanged, unless it already exists there."""
        if not find_latest_version_path(self.target, name):
            self.replace(name, self[name])

    def replace(self, name: str, data: DataFrame | PrepartitionedRows) -> None:
        """Write a new version of the table, which becomes visible to readers once it is complete."""
        self._write(
            name, data, get_next_version_path(self.target, name), "errorifexists"
        )

    def _version_based_on(self, name: str, base_path: str) -> str:
        """Start an incremental version on top of ``base_path`` and return its path.

        A base in the same folder is referenced by relative path, so the folder can be moved.
        """
        path, (parent, _, base_name) = get_next_version_path(
            self.target, name, partial=True
        ), base_path.rpartition("/")
        Folder(self.spark, path).write_note(
            BASE_MARKER_FILE,
            f"../{base_name}" if parent == self.target.path else base_path,
        )
        return path

    def _write(
        self, name: str, data: DataFrame | PrepartitionedRows, path: str, mode: str
    ) -> None:
        spec = TABLES[name]
        is_prepartitioned = isinstance(data, PrepartitionedRows)
        data = data.rows if is_prepartitioned else data
        data = data.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in spec.columns.items())
        )
        if spec.bulky and not is_prepartitioned:
            # Unlike repartition, rebalance splits the skewed partitions of systems with many rows.
            data = data.hint("rebalance", *spec.partition_by)
        if spec.sort_by:
            data = data.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        # A unique attempt ID prevents this write from committing task files left by a killed write.
        writer = data.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*spec.partition_by).parquet(path, mode=mode)


class StagedBatch:
    """A batch of new rows that must be appended to several tables together.

    Parquet has no transactions, so the rows and their assigned IDs are staged before any table is
    modified. If a job stops after :meth:`seal`, :func:`finish_staged_batches` completes the batch.
    """

    def __init__(self, store: Store, name: str | None = None):
        self._store = store
        self._name = name or uuid.uuid4().hex
        self._staging = Folder(store.spark, store.target / "_staged")
        self._folder = Folder(store.spark, self._staging / self._name)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table's new rows to the staging folder and return a DataFrame that reads them back."""
        df.write.parquet(self._folder / name)
        return self._store.spark.read.schema(df.schema).parquet(self._folder / name)

    def seal(self) -> None:
        """Mark the batch as fully staged, so that either this run or the next will apply it."""
        self._staging.mark(f"{self._name}.sealed")

    def append_to(self, table_names: Iterable[str]) -> None:
        """Append the staged rows to the given tables."""
        run_concurrently(
            self._store.spark, *(partial(self._append, name) for name in table_names)
        )

    def apply(self) -> None:
        """Seal the batch, append all staged rows to their tables and mark it as applied."""
        self.seal()
        self.append_to(self._folder.names())
        self._staging.mark(f"{self._name}.applied")

    def _append(self, name: str) -> None:
        self._store.append(
            name,
            self._store.spark.read.schema(TABLES[name].ddl).parquet(
                self._folder / name
            ),
        )


def finish_staged_batches(store: Store) -> None:
    """Apply any sealed batches left unfinished by an interrupted job. Jobs call this before assigning IDs."""
    staging = Folder(store.spark, store.target / "_staged")
    sealed = {marker.removesuffix(".sealed") for marker in staging.names("*.sealed")}
    applied = {marker.removesuffix(".applied") for marker in staging.names("*.applied")}
    for name in sorted(sealed - applied):
        StagedBatch(store, name).apply()
