"""DuckDB SQL equivalents of the audits."""

from perfdelta.plans.sql import FEED_CTE

INVALID_ROWS_SQL = f"""
WITH {FEED_CTE},
measurements AS (
    SELECT 'runner_feed' AS table_name, message_key AS row_key, measure_type, x, y FROM runs
    UNION ALL SELECT 'results', id, measure_type, x, y FROM results
),
absent AS (
    UNPIVOT (
        SELECT message_key, COLUMNS('_id$|^measure_type$|^x$|^y$|^iterations$|ed_at$') IS NULL FROM runs
    ) ON COLUMNS(* EXCLUDE (message_key))
)
SELECT table_name, row_key, 'bad_measure_type' AS rule_name FROM measurements
    WHERE measure_type NOT IN ('time', 'cycles')
UNION ALL SELECT table_name, row_key, 'unequal_samples' FROM measurements WHERE len(x) != len(y)
UNION ALL SELECT table_name, row_key, 'bad_sample' FROM measurements
    WHERE len(list_filter(list_concat(x, y), lambda v: isfinite(v) IS NOT TRUE)) > 0
UNION ALL SELECT 'runner_feed', message_key, 'null_' || name FROM absent WHERE value
UNION ALL SELECT 'commits', commit_hash, 'bad_commit_hash' FROM commits
    WHERE NOT regexp_full_match(commit_hash, '[0-9a-f]{{40}}')
UNION ALL SELECT 'commits', commit_hash, 'bad_parent_hash' FROM commits
    WHERE NOT regexp_full_match(parent_hash, '[0-9a-f]{{40}}')
"""

_FOREIGN_KEYS = [
    ("results runner_feed bench_functions", "benchmark_id", "benchmarks", "id"),
    ("results runner_feed compilations", "system_config_id", "system_configs", "id"),
    ("results runner_feed compilations commit_files", "commit_id", "commits", "id"),
    ("results runner_feed", "test_id", "tests", "id"),
    ("tests", "function_id", "bench_functions", "id"),
    ("commit_files", "file_id", "repo_files", "id"),
    ("commits", "parent_hash", "commits", "commit_hash"),
]

ORPHAN_REFERENCES_SQL = """
SELECT 'benchmarks' AS table_name, 'watched_paths' AS column_name, file_path AS missing_value,
    count(DISTINCT id) AS n_rows
FROM (SELECT id, unnest(watched_paths) AS file_path FROM benchmarks) ANTI JOIN repo_files USING (file_path)
WHERE file_path IS NOT NULL GROUP BY file_path
""" + "".join(
    f"""UNION ALL SELECT '{table}', '{column}', {column}::VARCHAR, count(*) FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target}) GROUP BY {column}
""" for tables, column, target, key in _FOREIGN_KEYS for table in tables.split()
)

DUPLICATE_KEYS_SQL = """
WITH uses(key_name, key_value, is_stored) AS (
    SELECT 'suite_name', name, true FROM benchmarks
    UNION ALL SELECT 'suite_name', name, false FROM suite_requests
    UNION ALL SELECT 'function_name', name, true FROM bench_functions
    UNION ALL SELECT 'function_name', unnest(function_specs).name, false FROM suite_requests
    UNION ALL SELECT 'commit_hash', commit_hash, true FROM commits
    UNION ALL SELECT 'commit_hash', unnest(commit_objects).commit_hash, false FROM history_exports
    UNION ALL SELECT 'message_key', message_key, false FROM runner_feed
)
SELECT key_name, key_value, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_incoming
FROM uses WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

_UNIQUE_KEYS = {
    "benchmarks": ["id", "name"],
    "bench_functions": ["id", "name"],
    "tests": ["id"],
    "system_configs": ["id"],
    "commits": ["id", "commit_hash"],
    "repo_files": ["id", "file_path"],
    "commit_files": ["commit_id, file_id"],
    "compilations": ["system_config_id, commit_id"],
    "results": ["id"],
}

CATALOG_KEY_AUDIT_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS n_repeated_values,
    coalesce(sum(n - 1), 0)::BIGINT AS n_surplus_rows, min(concat_ws(', ', {key})) AS first_value
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL HAVING n > 1)
""" for table, keys in _UNIQUE_KEYS.items() for key in keys)

REFIT_STORED_RESULTS_SQL = """
WITH points AS (SELECT id, unnest(x) AS x, unnest(y) AS y FROM results),
fittable AS (
    SELECT id FROM points GROUP BY ALL HAVING bool_and((isfinite(x) AND isfinite(y)) IS TRUE) AND min(x) < max(x)
),
fits AS (
    SELECT id, if(min(y) = max(y), 0, regr_slope(y, x)) AS refitted_slope,
        if(min(y) = max(y), 1, regr_r2(y, x)) AS r_squared
    FROM points SEMI JOIN fittable USING (id) GROUP BY id
)
SELECT id AS result_id, system_config_id, commit_id, test_id, slope AS stored_slope, refitted_slope, fits.r_squared,
    CASE WHEN refitted_slope IS NULL THEN 'unfittable'
        WHEN NOT isfinite(slope) OR abs(slope - refitted_slope) > 0.001 * abs(refitted_slope) THEN 'slope_differs'
        WHEN fits.r_squared < 0.99 THEN 'poor_fit' END AS finding
FROM results LEFT JOIN fits USING (id) WHERE finding IS NOT NULL
"""

MISFILED_RESULTS_SQL = """
SELECT system_config_id, r.benchmark_id, f.benchmark_id AS test_benchmark_id, count(*) AS n_results,
    sum(benchmark_duration_us)::BIGINT AS duration_us, max(result_at) AS last_at
FROM results r JOIN tests t ON t.id = test_id JOIN bench_functions f ON f.id = function_id
WHERE r.benchmark_id != f.benchmark_id GROUP BY ALL
"""
