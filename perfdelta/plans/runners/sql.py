"""DuckDB reference queries for the runner feed jobs.

DuckDB has no built-in ``sha512``; register it as a UDF before running the queries that use it.
"""

from perfdelta.plans.sql import FEED_CTE, FITS_CTE, SLOTS_CTE

FIT_MEASUREMENTS_SQL = f"""
WITH {FITS_CTE}
SELECT message_key, n, slope, intercept, r_squared, (r_squared >= 0.99) IS TRUE AS accepted
FROM runs LEFT JOIN fits USING (message_key)
"""

VALID_RUNS_SQL = f"WITH {FITS_CTE} SELECT * FROM valid_runs"

MEASUREMENT_CYCLE_SQL = f"""
WITH {FITS_CTE}, {SLOTS_CTE},
refilled AS (
    SELECT system_config_id, n + count(message_key) AS n
    FROM slots LEFT JOIN valid_runs USING (system_config_id, benchmark_id, commit_id, test_id)
    GROUP BY system_config_id, benchmark_id, commit_id, test_id, slots.n
),
lowest AS (FROM refilled QUALIFY n = min(n) OVER (PARTITION BY system_config_id))
SELECT id AS system_config_id, (SELECT count(*) FROM valid_runs r WHERE r.system_config_id = s.id) AS n_appended,
    min(n) AS min_count, count(*) FILTER (n < 10) AS n_next
FROM system_configs s LEFT JOIN lowest ON lowest.system_config_id = s.id GROUP BY s.id
"""

_LATEST = "row_number() OVER (PARTITION BY system_config_id, commit_id ORDER BY sent_at DESC, message_key DESC) = 1"

RECORD_BUILD_DIGESTS_SQL = f"""
WITH {FEED_CTE}, latest AS (FROM stored_builds QUALIFY {_LATEST})
SELECT system_config_id, commit_id, if(message_key IS NULL, executable_hash, sha512(executable)) AS executable_hash,
    CASE WHEN message_key IS NULL THEN 'kept' WHEN c.commit_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT DISTINCT * FROM compilations) c FULL JOIN latest USING (system_config_id, commit_id)
"""

PLAN_REBUILDS_SQL = f"""
WITH {FEED_CTE}, {SLOTS_CTE},
cached AS (FROM feed WHERE kind = 'cache' QUALIFY {_LATEST}),
needed AS (SELECT DISTINCT id AS system_config_id, commit_id FROM system_configs, required)
SELECT system_config_id, commit_id, executable_hash AS recorded_hash, sha512(executable) AS actual_hash,
    CASE WHEN recorded_hash IS NULL THEN 'unrecorded' WHEN actual_hash IS NULL THEN 'missing'
        WHEN recorded_hash != actual_hash THEN 'mismatch' ELSE 'ok' END AS reason,
    reason != 'ok' AS should_compile
FROM needed LEFT JOIN (SELECT DISTINCT * FROM compilations) USING (system_config_id, commit_id)
LEFT JOIN cached USING (system_config_id, commit_id)
"""

DIGEST_ARTIFACT_FILES_SQL = f"""
WITH {FEED_CTE}
SELECT message_key, octet_length(executable) AS n_bytes, sha512(executable) AS executable_hash
FROM feed WHERE kind = 'build' AND executable IS NOT NULL
"""

RUN_BUILD_PROVENANCE_SQL = f"""
WITH {FEED_CTE}, builds AS (FROM feed WHERE kind = 'build')
SELECT r.message_key, b.message_key AS build_key, b.sent_at AS built_at, sha512(b.executable) AS executable_hash,
    CASE WHEN b.message_key IS NOT NULL THEN EXISTS (
        FROM builds later WHERE later.system_config_id = r.system_config_id AND later.commit_id = r.commit_id
            AND later.sent_at > r.started_at AND later.executable IS DISTINCT FROM b.executable
    ) END AS superseded
FROM runs r LEFT JOIN builds b
    ON b.system_config_id = r.system_config_id AND b.commit_id = r.commit_id AND b.sent_at <= r.started_at
WHERE r.system_config_id IS NOT NULL AND r.commit_id IS NOT NULL AND r.started_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.message_key ORDER BY b.sent_at DESC, b.message_key DESC) = 1
"""

SUPERSEDED_RESULTS_SQL = """
SELECT id AS result_id, system_config_id, benchmark_id, commit_id, test_id,
    b.executable_hash AS measured_hash, c.executable_hash AS current_hash,
    count(*) FILTER ((measured_hash != current_hash) IS NOT TRUE)
        OVER (PARTITION BY system_config_id, benchmark_id, commit_id, test_id) AS n_left
FROM results LEFT JOIN result_builds b ON b.result_id = id
LEFT JOIN (SELECT DISTINCT * FROM compilations) c USING (system_config_id, commit_id)
QUALIFY measured_hash != current_hash
"""
