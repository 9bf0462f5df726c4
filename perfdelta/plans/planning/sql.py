"""DuckDB reference queries for the planning jobs."""

from perfdelta.plans.sql import LOG_CTE, SLOTS_CTE, WATCHES_CTE

_SUITE_SIZE = "(SELECT count(*) FROM suite_tests t WHERE t.benchmark_id = s.id)"

COMMITS_TO_MEASURE_SQL = f"""
WITH {SLOTS_CTE}
SELECT commit_id, benchmark_id, commit_hash, name AS benchmark_name, is_affected, is_parent, {_SUITE_SIZE} AS n_tests
FROM required JOIN benchmarks s ON s.id = benchmark_id
"""

INCOMING_COMMIT_IMPACT_SQL = f"""
WITH {LOG_CTE}, {WATCHES_CTE},
hits AS (
    SELECT commit_hash, benchmark_id, count(*) AS n_paths FROM new_paths JOIN watches USING (file_path) GROUP BY ALL
)
SELECT commit_hash, benchmark_id, name AS benchmark_name, n_paths, {_SUITE_SIZE} AS n_tests
FROM hits JOIN benchmarks s ON s.id = benchmark_id
"""

NEXT_CYCLE_WITHOUT_ORDER_SQL = f"""
WITH {SLOTS_CTE}
SELECT system_config_id, commit_id, commit_hash, benchmark_id, name AS benchmark_name, test_id, n AS count_results
FROM slots JOIN benchmarks ON id = benchmark_id
QUALIFY n = min(n) OVER (PARTITION BY system_config_id) AND n < 10
"""

SLOT_COVERAGE_SQL = f"""
WITH {SLOTS_CTE}
SELECT benchmark_id, commit_id, test_id, count(*) FILTER (n > 0) AS n_started, count(*) FILTER (n >= 10) AS n_finished,
    coalesce(list(struct_pack(system_config_id, count_results := n) ORDER BY system_config_id) FILTER (n > 0), [])
        AS counts
FROM slots GROUP BY ALL
"""

COVERAGE_PROGRESS_SQL = f"""
WITH {SLOTS_CTE}
SELECT system_config_id, benchmark_id, count(*) AS n_slots, count(*) FILTER (n = 0) AS n_untouched,
    count(*) FILTER (n >= 10) AS n_finished, sum(greatest(10 - n, 0))::BIGINT AS results_missing,
    1 - results_missing / (10 * n_slots) AS share_done
FROM slots GROUP BY system_config_id, benchmark_id
"""

REMAINING_CYCLES_SQL = f"""
WITH {SLOTS_CTE},
costs AS (SELECT test_id, avg(benchmark_duration_us) AS cost FROM results GROUP BY ALL)
SELECT system_config_id, level - min(n) + 1 AS cycle_no, count(*) AS n_slots, count(DISTINCT commit_id) AS n_commits,
    sum(coalesce(cost, 0)) AS expected_us
FROM slots LEFT JOIN costs USING (test_id) JOIN range(10) levels(level) ON n <= level
GROUP BY system_config_id, level
"""
