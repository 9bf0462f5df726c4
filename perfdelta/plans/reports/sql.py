"""DuckDB reference queries for the report outputs."""

from perfdelta.plans.sql import CELL_KEYS, CELLS_CTE, PAIRS_CTE, REPORT_CTE

REGRESSION_REPORT_SQL = f"""
WITH {REPORT_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM report),
times AS (
    SELECT line, unnest([a_avg, b_avg, pooled_stddev, abs_diff]) AS seconds, unnest([1, 2, 3, 4]) AS place FROM numbered
),
rounded AS (
    SELECT *, printf('%.14e', abs(seconds)) AS digits,
        (round(digits[:16]::DECIMAL(18, 14), 1) || digits[17:])::DOUBLE AS size,
        CASE WHEN size >= 1 THEN 0 WHEN size >= 1e-3 THEN 1 WHEN size >= 1e-6 THEN 2 ELSE 3 END AS unit,
        printf('%.1e', size * 1000 ** unit)::DECIMAL(38, 24)::VARCHAR.rtrim('0').rtrim('.') AS number
    FROM times
),
texts AS (
    SELECT line,
        list(if(seconds < 0, '-', '') || number || [' s', ' ms', ' us', ' ns'][unit + 1] ORDER BY place) AS text
    FROM rounded GROUP BY line
)
SELECT commit_id, commit_hash, summary, benchmark_name, system_config_id, function_name, x, y,
    text[1] AS a_avg, text[2] AS b_avg, text[3] AS pooled_stddev, text[4] AS abs_diff, rel_diff, sigmas
FROM numbered JOIN texts USING (line)
ORDER BY commit_id, benchmark_name, system_config_id, function_name, x, y NULLS LAST
"""

TOP_CHANGE_PER_COMMIT_SQL = f"""
WITH {REPORT_CTE}
SELECT * EXCLUDE (a_n, b_n) FROM report
QUALIFY row_number() OVER (
    PARTITION BY commit_id
    ORDER BY sigmas DESC NULLS FIRST, benchmark_name, system_config_id, function_name, x, y NULLS LAST
) = 1
ORDER BY commit_id
"""

RESULTS_DETAIL_SQL = """
SELECT measure_type, slope, result_at, s.name AS benchmark_name, system_config_id, f.name AS function_name, t.x, t.y,
    commit_id, commit_hash, parent_hash, r.x AS result_x, r.y AS result_y, r_squared, intercept
FROM results r, benchmarks s, commits c, tests t, bench_functions f
WHERE s.id = r.benchmark_id AND c.id = commit_id AND t.id = test_id AND f.id = function_id
"""

CELL_STATS_SQL = f"""
WITH {CELLS_CTE}
SELECT commit_id, s.name AS benchmark_name, system_config_id, f.name AS function_name, x, y, measure_type,
    commit_hash, parent_hash, summary, n, mean / 1e6 AS mean_value, sd / 1e6 AS stddev_value
FROM all_cells a, benchmarks s, commits c, bench_functions f
WHERE s.id = a.benchmark_id AND c.id = commit_id AND f.id = function_id
"""

CHANGE_SCORES_SQL = f"""
WITH {PAIRS_CTE}
SELECT {CELL_KEYS}, measure_type, a_n, b_n, a_mean / 1e6 AS a_avg, b_mean / 1e6 AS b_avg,
    a_sd / 1e6 AS a_stddev, b_sd / 1e6 AS b_stddev, pooled / 1e6 AS pooled_stddev, b_avg - a_avg AS abs_diff,
    100 * (b_avg / nullif(a_avg, 0) - 1) AS rel_diff, abs(abs_diff) / nullif(pooled_stddev, 0) AS sigmas
FROM all_pairs
"""

REFRESH_CELL_STATS_SQL = f"""
WITH {CELLS_CTE}
SELECT {CELL_KEYS}, count(*) AS n, avg(slope) AS mean_slope,
    if(min(slope) = max(slope) AND n > 1, 0, stddev_samp(slope)) AS stddev_slope,
    CASE WHEN max(result_at) < TIMESTAMPTZ '2024-09-01 00:00:00+00' THEN 'kept'
        WHEN min(result_at) < TIMESTAMPTZ '2024-09-01 00:00:00+00' THEN 'updated' ELSE 'inserted' END AS action
FROM samples GROUP BY {CELL_KEYS}
"""

LOAD_CATALOG_SQL = """
WITH watched AS (FROM (SELECT unnest(watched_paths) AS file_path FROM benchmarks) WHERE file_path IS NOT NULL)
SELECT 'benchmarks' AS table_name, count(*) AS n_rows FROM benchmarks
UNION ALL SELECT 'bench_functions', count(*) FROM bench_functions
UNION ALL SELECT 'tests', count(*) FROM tests
UNION ALL SELECT 'system_configs', count(*) FROM system_configs
UNION ALL SELECT 'commits', count(*) FROM commits
UNION ALL SELECT 'repo_files', count(*) FROM (SELECT file_path FROM repo_files UNION FROM watched)
UNION ALL SELECT 'commit_files', count(*) FROM commit_files
UNION ALL SELECT 'benchmark_files', count(*) FROM watched
UNION ALL SELECT 'compilations', count(*) FROM compilations
UNION ALL SELECT 'results', count(*) FROM results
"""
