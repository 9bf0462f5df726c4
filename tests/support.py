"""Helpers for building small tables and comparing rows."""

import hashlib
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from perfdelta.settings import BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF
from perfdelta.sources.catalog import Catalog
from perfdelta.sources.schemas import (
    AUXILIARY_TABLES,
    CATALOG_TABLES,
    INCOMING_TABLES,
    TABLES,
)

INPUT_TABLES = [
    name
    for name in CATALOG_TABLES | INCOMING_TABLES | AUXILIARY_TABLES
    if name != "benchmark_files"
]


def commit_hash(label) -> str:
    return hashlib.sha1(str(label).encode()).hexdigest()


def at(minutes: float = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def result(commit_id: int, slope: float, test_id: int = 1, **columns) -> dict:
    """Build a ``results`` row for suite 1 on system ``s``; ``columns`` overrides the defaults."""
    defaults = dict(
        id=str(uuid.uuid4()),
        measure_type="time",
        benchmark_id=1,
        system_config_id="s",
        result_at=at(),
    )
    linear_fit = dict(
        x=[1.0, 2.0],
        y=[slope, 2 * slope],
        slope=float(slope),
        intercept=0.0,
        r_squared=1.0,
        iterations=2,
    )
    return (
        defaults
        | linear_fit
        | dict(commit_id=commit_id, test_id=test_id, benchmark_duration_us=100)
        | columns
    )


def make_run_message(key: str, minute: float, **columns) -> dict:
    """Build a ``runner_feed`` run message (test 1, commit 1, system ``s``, slope 2), with ``columns`` as overrides."""
    ids = dict(system_config_id="s", commit_id=1, benchmark_id=1, test_id=1)
    timing = dict(
        measure_type="time",
        x=[1.0, 2.0],
        y=[5.0, 7.0],
        iterations=2,
        started_at=at(),
        ended_at=at(1),
    )
    return (
        dict(message_key=key, kind="run", sent_at=at(minute)) | ids | timing | columns
    )


def make_file_message(
    key: str,
    minute: float,
    executable: bytes | None,
    kind: str = "build",
    commit_id: int = 1,
) -> dict:
    """Build a ``runner_feed`` message that reports an executable on system ``s``."""
    envelope = dict(message_key=key, kind=kind, sent_at=at(minute))
    return envelope | dict(
        system_config_id="s", commit_id=commit_id, executable=executable
    )


def sha512(content: bytes) -> str:
    return hashlib.sha512(content).hexdigest()


def make_required_commit_tables(
    commit_count: int, test_count: int
) -> dict[str, list[dict]]:
    """Build tables for system ``s`` and a suite that requires every commit in a chain when commit 1 is the baseline."""
    return make_suite_tables(test_count, ("watched.c",)) | dict(
        system_configs=[dict(id="s")],
        commits=make_commit_chain(commit_count),
        repo_files=[dict(id=1, file_path="watched.c")],
        commit_files=[dict(commit_id=n, file_id=1) for n in range(2, commit_count + 1)],
    )


def make_commit_chain(commit_count: int) -> list[dict]:
    """Build ``commits`` rows for a linear history with ids starting at 1."""
    return [
        dict(
            id=n,
            commit_hash=commit_hash(n),
            parent_hash=commit_hash(n - 1) if n > 1 else None,
        )
        for n in range(1, commit_count + 1)
    ]


def make_suite_tables(
    test_count: int, watched_paths: tuple[str, ...] = ()
) -> dict[str, list[dict]]:
    """Build the tables for one suite with one function, where test N has a single operand of size N."""
    return dict(
        benchmarks=[
            dict(
                id=1,
                name="suite",
                generate_function="draw_integer",
                watched_paths=list(watched_paths),
            )
        ],
        bench_functions=[dict(id=1, name="big_sqrt", benchmark_id=1, x_label="size")],
        tests=[
            dict(id=n, function_id=1, x=n, seed_value=n / 1000)
            for n in range(1, test_count + 1)
        ],
    )


def write_catalog(catalog_dir, **tables: list[dict]) -> str:
    """Write a catalogue directory. Omitted tables are empty and omitted columns are null."""
    Path(catalog_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        write_table(f"{catalog_dir}/{name}.parquet", name, tables.get(name, []))
    return str(catalog_dir)


def write_table(path, name: str, rows: list[dict]) -> None:
    columns = ", ".join(
        f"NULL::{_to_duckdb_type(dtype)} AS {column}"
        for column, dtype in TABLES[name].columns.items()
    )
    pq.write_table(
        pa.Table.from_pylist(
            rows, duckdb.sql(f"SELECT {columns}").to_arrow_table().schema
        ),
        path,
    )


def _to_duckdb_type(dtype: str) -> str:
    if dtype.startswith("array<"):
        return _to_duckdb_type(dtype[6:-1]) + "[]"
    return {"timestamp": "timestamptz", "binary": "blob"}.get(
        dtype, dtype.translate(str.maketrans("<>:", "() "))
    )


def run_sql(catalog_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over the tables in a catalogue directory."""
    with duckdb.connect() as connection:
        connection.create_function("sha512", sha512, ["BLOB"], "VARCHAR")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{catalog_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def snapshot_tables(spark, catalog_dir: str, *table_names: str) -> dict[str, list[str]]:
    """Snapshot the named tables for an equality check that ignores row order."""
    return {
        name: sorted(map(repr, collect_rows(Catalog(spark, catalog_dir)[name])))
        for name in table_names
    }


def collect_sorted_values(table: DataFrame | list[dict], *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    rows = collect_rows(table) if isinstance(table, DataFrame) else table
    tuples = sorted(
        (tuple(row[column] for column in columns) for row in rows), key=_nulls_last_key
    )
    return [values[0] for values in tuples] if len(columns) == 1 else tuples


def group_rows(rows: list[dict], keys: list[str]) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Compare as multisets on the expected rows' columns, allowing only for floating-point rounding."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not expected:
        return
    float_columns = {
        column
        for row in actual + expected
        for column, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)
    scales = {
        column: _median_magnitude(row[column] for row in expected)
        for column in columns
        if column in float_columns
    }

    def sort_key(row: dict) -> list:
        return [
            (
                f"{row[c]:.6e}"
                if c in float_columns and row[c] is not None
                else _normalized_repr(row[c])
            )
            for c in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for column in columns:
            assert _values_match(
                actual_row[column], expected_row[column], scales.get(column)
            ), f"{column} differs:\n{actual_row}\n{expected_row}"


def _median_magnitude(values) -> float:
    magnitudes = sorted(
        abs(value) for value in values if value and math.isfinite(value)
    )
    return magnitudes[len(magnitudes) // 2] if magnitudes else 1.0


def _values_match(actual, expected, scale: float | None) -> bool:
    if scale is None or actual is None or expected is None or math.isnan(expected):
        return _normalized_repr(actual) == _normalized_repr(expected)
    return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8 * scale)


def _normalized_repr(value) -> str:
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _nulls_last_key(values: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in values]


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_task_settings(rows_per_task: int) -> dict:
    """Return settings that force the large-table code paths on small data: split groups and non-broadcast joins."""
    return {
        ROWS_PER_TASK_CONF: rows_per_task,
        BROADCAST_ROWS_CONF: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


def small_task_session_settings(spark, rows_per_task: int | None):
    return session_settings(
        spark, small_task_settings(rows_per_task) if rows_per_task else {}
    )


@contextmanager
def started_ahead(request, run):
    """Submit ``run(case)`` for each selected test in the requesting module and yield the futures keyed by case.

    Query planning dominates on small tables, so several concurrent jobs take little longer than one.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
