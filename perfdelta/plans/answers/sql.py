"""DuckDB SQL equivalents of the answer checks."""

from perfdelta.plans.sql import GOLDEN_CTE

RECORD_GOLDEN_DIGESTS_SQL = f"""
WITH {GOLDEN_CTE}
SELECT test_id, golden AS hash_value,
    CASE WHEN recorded_from IS NOT NULL THEN 'recorded' WHEN golden IS NULL THEN 'none' ELSE 'stored' END AS origin,
    recorded_from
FROM golden
"""

DIGEST_MISMATCHES_SQL = f"""
WITH {GOLDEN_CTE}
SELECT message_key, test_id, system_config_id, commit_id, golden AS expected, hash_value AS actual
FROM runs JOIN golden USING (test_id) WHERE expected IS DISTINCT FROM actual
"""

ANSWER_BREAKING_COMMITS_SQL = f"""
WITH {GOLDEN_CTE},
tallies AS (
    SELECT commit_id, commit_hash, parent_hash, test_id,
        count(*) AS n_runs, count(*) FILTER (hash_value != golden) AS n_wrong
    FROM runs JOIN golden USING (test_id) JOIN commits ON id = commit_id WHERE hash_value IS NOT NULL GROUP BY ALL
)
SELECT b.commit_id, b.test_id, b.n_runs, b.n_wrong,
    CASE WHEN b.n_wrong < b.n_runs THEN 'flaky' WHEN a.n_runs IS NULL THEN 'parent_untested'
        WHEN a.n_wrong > 0 THEN 'inherited' ELSE 'introduced' END AS finding
FROM tallies b LEFT JOIN tallies a ON a.commit_hash = b.parent_hash AND a.test_id = b.test_id WHERE b.n_wrong > 0
"""
