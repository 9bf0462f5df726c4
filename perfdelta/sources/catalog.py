"""Read access to the tables of a benchmarking catalog."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from perfdelta.sources.folders import Folder
from perfdelta.sources.schemas import CATALOG_TABLES, TABLES

Source = str | Mapping[str, DataFrame]
"""A folder containing each table as ``NAME.parquet``, or a mapping of table names to DataFrames."""

BASE_MARKER_FILE = "_BASE"
"""Marker file in a table's folder containing the path of a base folder whose rows are also part of the table."""


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


def find_latest_version_path(folder: Folder, name: str) -> str | None:
    """Return the path of the latest committed version (``NAME.parquet``, ``NAME.v2.parquet``, ...), or None."""
    versions = _parse_versions(name, folder.finished(f"{name}.*"))
    return folder / versions[max(versions)] if versions else None


def get_next_version_path(folder: Folder, name: str, partial: bool = False) -> str:
    """Return the path for the table's next version, skipping versions left by failed writes.

    A ``partial`` version contains only the rows appended to its base and has the suffix ``.added.parquet``.
    """
    version = max(_parse_versions(name, folder.names(f"{name}.*")), default=0) + 1
    return (
        folder
        / f"{name}{f'.v{version}' if version > 1 else ''}{'.added' if partial else ''}.parquet"
    )


def _parse_versions(name: str, entries: list[str]) -> dict[int, str]:
    matches = (
        re.fullmatch(rf"{name}(?:\.v(\d+))?(?:\.added)?\.parquet", entry)
        for entry in entries
    )
    return {int(match[1] or 1): match[0] for match in matches if match}


class Catalog:
    """Exposes each table as a DataFrame with its declared schema: ``catalog["commits"]``."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._frames = source if isinstance(source, Mapping) else {}
        self._folder = None if isinstance(source, Mapping) else Folder(spark, source)

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self.location(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        path = self.location(name)
        return (
            self._read(name, path)
            if path
            else self._frame(name).selectExpr(*TABLES[name].columns)
        )

    def stored_tables(self) -> list[str]:
        """Return the catalog table names, including ``benchmark_files`` only if it exists."""
        return [
            name for name in CATALOG_TABLES if name != "benchmark_files" or name in self
        ]

    def location(self, name: str) -> str | None:
        """Return the path of the table's current version, or None if it has no files."""
        if self._folder is None:
            return None
        unversioned = f"{name}.parquet"
        return find_latest_version_path(self._folder, name) or (
            self._folder / unversioned if unversioned in self._folder else None
        )

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist yet."""
        return (
            self[name]
            if name in self
            else self.spark.read.schema(TABLES[name].ddl).parquet()
        )

    def ids(self, name: str, alias: str) -> DataFrame:
        """Return the table's ``id`` column, aliased to its foreign key name."""
        return self[name].selectExpr(f"id AS {alias}")

    def check_schema(self, name: str) -> None:
        """Raise :class:`SchemaMismatchError` unless the table has exactly the declared columns and types."""
        path = self.location(name)
        df = self.spark.read.parquet(path) if path else self._frame(name)
        expected = set(TABLES[name].columns.items())
        actual = set(df.dtypes)
        if expected != actual:
            raise SchemaMismatchError(
                f"{name}: declared {sorted(expected - actual)} but found {sorted(actual - expected)}"
            )

    def _read(self, name: str, path: str) -> DataFrame:
        table = TABLES[name]
        folder = Folder(self.spark, path)
        df = self.spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)
        for column in table.partition_by:
            # Spark writes empty strings to the null partition. These columns are never null, so restore them.
            if folder.names(f"{column}=__HIVE_DEFAULT_PARTITION__"):
                df = df.fillna("", [column])
        if table.bulky and folder.names(BASE_MARKER_FILE):
            return self._read(
                name, folder.resolve(folder.read_note(BASE_MARKER_FILE))
            ).unionByName(df)
        return df

    def _frame(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise KeyError(f"the catalogue has no table {name}")
        return self._frames[name]
