"""Row-level, foreign key and unique key checks. Each audit is read-only and lists all violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfdelta.functions.identifiers import is_commit_hash
from perfdelta.functions.numbers import all_finite
from perfdelta.operators.joins import flag_matches
from perfdelta.settings import MEASURE_TYPES
from perfdelta.sources.catalog import Catalog, Source
from perfdelta.sources.feed import filter_by_kind
from perfdelta.sources.schemas import CATALOG_TABLES

REQUIRED_RUN_COLUMNS = (
    "system_config_id",
    "commit_id",
    "benchmark_id",
    "test_id",
    "measure_type",
    "x",
    "y",
    "iterations",
    "started_at",
    "ended_at",
)

# Maps each foreign key column to the table and column it references.
FOREIGN_KEY_TARGETS = {
    "benchmark_id": ("benchmarks", "id"),
    "system_config_id": ("system_configs", "id"),
    "commit_id": ("commits", "id"),
    "test_id": ("tests", "id"),
    "function_id": ("bench_functions", "id"),
    "file_id": ("repo_files", "id"),
    "parent_hash": ("commits", "commit_hash"),
    "watched_paths": ("repo_files", "file_path"),
}

FOREIGN_KEYS = {
    "results": ("benchmark_id", "system_config_id", "commit_id", "test_id"),
    "runner_feed": ("benchmark_id", "system_config_id", "commit_id", "test_id"),
    "compilations": ("system_config_id", "commit_id"),
    "commit_files": ("commit_id", "file_id"),
    "benchmark_files": ("benchmark_id", "file_id"),
    "bench_functions": ("benchmark_id",),
    "tests": ("function_id",),
    "commits": ("parent_hash",),
    "benchmarks": ("watched_paths",),
}


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one (row_key, rule_name) row per violation. A rule is violated when its condition is true."""
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return df.select(
        F.col(key).alias("row_key"), F.explode(violated_rules).alias("rule_name")
    )


def invalid_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the runs, results and commits that violate a not-null, format, measure-type or sample rule."""
    catalog = Catalog(spark, source)
    x, y = F.col("x"), F.col("y")
    measurement_rules = {
        "bad_measure_type": ~F.col("measure_type").isin(*MEASURE_TYPES),
        "unequal_samples": F.array_size(x) != F.array_size(y),
        "bad_sample": ~(all_finite(x) & all_finite(y)),
    }
    run_rules = {
        f"null_{column}": F.col(column).isNull() for column in REQUIRED_RUN_COLUMNS
    } | measurement_rules
    commit_rules = {
        f"bad_{column}": ~is_commit_hash(F.col(column))
        for column in ("commit_hash", "parent_hash")
    }
    violations = {
        "runner_feed": find_rule_violations(
            filter_by_kind(catalog["runner_feed"], "run"), "message_key", run_rules
        ).distinct(),
        "results": find_rule_violations(catalog["results"], "id", measurement_rules),
        "commits": find_rule_violations(
            catalog["commits"], "commit_hash", commit_rules
        ),
    }
    return _labelled_union("table_name", violations)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List the orphaned values of every foreign key, with their row counts.

    Each table is scanned once and aggregated to its distinct values before the lookup.
    """
    catalog = Catalog(spark, source)
    child_tables = [
        name
        for name in [*catalog.stored_tables(), "runner_feed"]
        if name in FOREIGN_KEYS
    ]
    child_keys = _labelled_union(
        "table_name",
        {
            name: _value_counts(catalog[name], FOREIGN_KEYS[name])
            for name in child_tables
        },
    )
    parent_keys = _labelled_union(
        "column_name",
        {
            column: catalog[table].selectExpr(f"string({key}) AS value")
            for column, (table, key) in FOREIGN_KEY_TARGETS.items()
        },
    )
    return find_orphan_rows(
        child_keys, parent_keys, ["column_name", "value"]
    ).selectExpr("table_name", "column_name", "value AS missing_value", "n_rows")


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``child`` with no match in ``parent`` on ``keys``. Rows with a null key are ignored."""
    # An anti-join would be pushed down into every branch of a unioned child, scanning the parent once per branch.
    flagged = flag_matches(
        child.dropna(subset=list(keys)), parent.select(*keys), "_has_parent"
    )
    return flagged.filter("NOT _has_parent").select(*child.columns)


def find_duplicate_keys(
    keys: Sequence[str],
    stored: DataFrame | None = None,
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Return the duplicate values of a single or composite key, with ``n_stored`` and ``n_incoming`` counts.

    As in a SQL unique constraint, keys containing a null never count as duplicates.
    """
    sides = {"stored": stored, "incoming": incoming}
    return (
        _labelled_union(
            "_side",
            {side: df.select(*keys) for side, df in sides.items() if df is not None},
        )
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*(F.count_if(F.col("_side") == side).alias(f"n_{side}") for side in sides))
        .filter("n_stored + n_incoming > 1")
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the names, hashes and message keys that would be duplicated if incoming data were appended as is."""
    catalog = Catalog(spark, source)

    def find_duplicates(**sides: tuple[str, str]) -> DataFrame:
        key_values = {
            side: catalog[table].selectExpr(f"{key_expr} AS key_value")
            for side, (table, key_expr) in sides.items()
        }
        return find_duplicate_keys(["key_value"], **key_values)

    duplicates = {
        "suite_name": find_duplicates(
            stored=("benchmarks", "name"), incoming=("suite_requests", "name")
        ),
        "function_name": find_duplicates(
            stored=("bench_functions", "name"),
            incoming=("suite_requests", "explode(function_specs.name)"),
        ),
        "commit_hash": find_duplicates(
            stored=("commits", "commit_hash"),
            incoming=("history_exports", "explode(commit_objects.commit_hash)"),
        ),
        "message_key": find_duplicates(incoming=("runner_feed", "message_key")),
    }
    return _labelled_union("key_name", duplicates)


def catalog_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate values and surplus rows for every primary and unique key of the stored tables."""
    catalog = Catalog(spark, source)

    def count_duplicates(table: str, key: Sequence[str]) -> DataFrame:
        return find_duplicate_keys(key, catalog[table]).agg(
            F.count("*").alias("n_repeated_values"),
            F.coalesce(F.sum(F.col("n_stored") - 1), F.lit(0)).alias("n_surplus_rows"),
            F.min(F.concat_ws(", ", *key)).alias("first_value"),
        )

    def audit_table(table: str) -> DataFrame:
        keys = [
            CATALOG_TABLES[table].key,
            *((column,) for column in CATALOG_TABLES[table].unique),
        ]
        return _labelled_union(
            "key_columns",
            {", ".join(key): count_duplicates(table, key) for key in keys},
        )

    return _labelled_union(
        "table_name", {name: audit_table(name) for name in catalog.stored_tables()}
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, value, n_rows) for each column's distinct values, cast to string.

    Array columns are exploded, counting each distinct element once per row.
    """
    for column, dtype in df.select(*columns).dtypes:
        if dtype.startswith("array"):
            df = df.withColumn(column, F.explode(F.array_distinct(column)))
    grouped_column = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column in columns)
    )
    value = F.coalesce(*(F.col(column).cast("string") for column in columns))
    return (
        df.groupingSets([[column] for column in columns], *columns)
        .agg(grouped_column.alias("column_name"), F.count("*").alias("n_rows"))
        .select("column_name", value.alias("value"), "n_rows")
    )


def _labelled_union(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ),
    )
