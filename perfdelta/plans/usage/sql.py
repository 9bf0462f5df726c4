"""DuckDB reference queries for the values that the usage jobs compute or estimate."""

from perfdelta.plans.sql import MONTH_EXPR

_DATED_RESULTS_CTE = f"dated AS (SELECT *, {MONTH_EXPR} AS month_start FROM results)"

MACHINE_TIME_ROLLUP_SQL = f"""
WITH {_DATED_RESULTS_CTE}
SELECT CASE WHEN system_config_id IS NULL THEN 'total' WHEN benchmark_id IS NULL THEN 'system'
        WHEN month_start IS NULL THEN 'suite' ELSE 'month' END AS level_name,
    system_config_id, benchmark_id, month_start, count(*) AS n_results, count(DISTINCT commit_id) AS n_commits,
    count(*) FILTER (r_squared < 0.99) AS n_poor_fits, sum(benchmark_duration_us)::BIGINT AS duration_us
FROM dated GROUP BY ROLLUP (system_config_id, benchmark_id, month_start) HAVING n_results > 0
"""

EXACT_DISTINCT_COVERAGE_SQL = f"""
WITH {_DATED_RESULTS_CTE}
SELECT benchmark_id, month_start, count(*) AS n_results, count(DISTINCT commit_id) AS commits,
    count(DISTINCT (system_config_id, commit_id, test_id)) AS slots,
    (
        SELECT count(DISTINCT (system_config_id, commit_id, test_id)) FROM dated earlier
        WHERE earlier.benchmark_id = dated.benchmark_id AND earlier.month_start <= dated.month_start
    ) AS slots_to_date
FROM dated GROUP BY benchmark_id, month_start
"""
