"""DuckDB reference queries that compute each streaming job's final output as a batch over its full input."""

from perfdelta.plans.sql import (
    FEED_CTE,
    GOLDEN_CTE,
    LOG_CTE,
    REPORT_CTE,
    SLOTS_CTE,
    WATCHES_CTE,
)

STREAM_REGRESSION_REPORT_SQL = (
    f"WITH {REPORT_CTE} SELECT * EXCLUDE (commit_hash, summary) FROM report"
)

STREAM_TEST_COVERAGE_SQL = f"""
WITH {SLOTS_CTE},
sizes AS (SELECT benchmark_id, count(*) AS n_tests FROM suite_tests GROUP BY ALL)
SELECT system_config_id, benchmark_id, commit_id, n_tests, count(*) AS n_started,
    count(*) FILTER (n >= 10) AS n_finished, if(n_started < n_tests, 0, min(n)) AS min_count
FROM counts
JOIN required USING (benchmark_id, commit_id)
JOIN suite_tests USING (benchmark_id, test_id)
JOIN sizes USING (benchmark_id)
GROUP BY system_config_id, benchmark_id, commit_id, n_tests
"""

STREAM_NEW_COMMITS_SQL = f"""
WITH {LOG_CTE}, {WATCHES_CTE}
SELECT commit_hash, parent_hash, count(DISTINCT file_path) AS n_files, count(DISTINCT benchmark_id) AS n_suites
FROM new_headers LEFT JOIN new_paths USING (commit_hash) LEFT JOIN watches USING (file_path) GROUP BY ALL
"""

STREAM_BUILD_DIGESTS_SQL = f"""
WITH {FEED_CTE}
SELECT system_config_id, commit_id, sha512(last(executable ORDER BY sent_at, message_key)) AS executable_hash,
    max(sent_at) AS built_at, count(*) AS n_builds, count(DISTINCT executable) AS n_digests
FROM stored_builds GROUP BY ALL
"""

STREAM_ANSWER_WATCH_SQL = f"""
WITH {GOLDEN_CTE}
SELECT test_id, golden AS golden_digest, count(*) AS n_runs,
    count(*) FILTER (hash_value IS DISTINCT FROM golden) AS n_mismatches,
    min(sent_at) FILTER (hash_value IS DISTINCT FROM golden) AS first_mismatch_at
FROM runs JOIN golden USING (test_id) GROUP BY ALL
"""

STREAM_RUNNER_THROUGHPUT_SQL = f"""
WITH {FEED_CTE}
SELECT system_config_id, to_timestamp(floor(epoch(ended_at) / 3600) * 3600) AS hour_start, count(*) AS n_runs,
    sum(greatest(epoch_us(ended_at) - epoch_us(started_at), 0))::BIGINT AS busy_us,
    count(*) FILTER (sent_at > ended_at + INTERVAL 10 MINUTE) AS n_delayed
FROM runs WHERE system_config_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL
"""

STREAM_RUNNER_SESSIONS_SQL = """
WITH starts AS (
    SELECT system_config_id, result_at AS first_at FROM results
    QUALIFY (result_at <= lag(result_at) OVER (PARTITION BY system_config_id ORDER BY result_at) + INTERVAL 10 MINUTE)
        IS NOT TRUE
)
SELECT r.system_config_id, first_at, max(result_at) AS last_at, count(*) AS n_results,
    sum(benchmark_duration_us)::BIGINT AS duration_us
FROM results r ASOF JOIN starts s ON r.system_config_id = s.system_config_id AND result_at >= first_at GROUP BY ALL
"""
