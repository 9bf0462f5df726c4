"""DuckDB reference queries for the suite jobs."""

from perfdelta.plans.sql import FEED_CTE, MAX_FILE_ID_SUBQUERY

_GRIDS_CTE = """
sizes AS (
    SELECT request_id, 1::BIGINT AS step_no, max_size AS operand_size FROM suite_requests WHERE max_size > 0
    UNION ALL
    SELECT request_id, step_no + 1, operand_size - if(operand_size >= 7, operand_size // 2, 1)
    FROM sizes WHERE operand_size > 1
),
specs AS (
    SELECT request_id, generate_subscripts(function_specs, 1) AS entry_no, unnest(function_specs) AS spec
    FROM suite_requests
),
extras AS (
    SELECT request_id, generate_subscripts(extra_cases, 1) AS entry_no, unnest(extra_cases) AS extra FROM suite_requests
),
grid AS (
    SELECT s.request_id, 'grid' AS origin, entry_no, a.operand_size AS x,
        if(spec.y_label IS NULL, NULL, b.operand_size) AS y, replica, spec.name AS function_name
    FROM specs s JOIN sizes a USING (request_id) JOIN sizes b USING (request_id), (VALUES (1), (2), (3)) r(replica)
    WHERE spec.name IS NOT NULL AND if(spec.y_label IS NULL, x = b.operand_size, x <= b.operand_size)
    UNION ALL
    SELECT request_id, 'extra', entry_no, extra.x, extra.y, 1, extra.function_name
    FROM extras WHERE extra.function_name IS NOT NULL AND extra.x IS NOT NULL
)"""

SIZE_SERIES_SQL = f"WITH RECURSIVE {_GRIDS_CTE} SELECT * FROM sizes"

TEST_GRIDS_WITHOUT_IDS_SQL = f"WITH RECURSIVE {_GRIDS_CTE} SELECT * FROM grid"

RESOLVE_CATALOG_NAMES_SQL = f"""
WITH RECURSIVE {_GRIDS_CTE}
SELECT request_id, entry_no, r.name AS benchmark_name, spec.name AS function_name,
    s.id AS benchmark_id, f.id AS function_id
FROM specs JOIN suite_requests r USING (request_id)
LEFT JOIN benchmarks s ON s.name = r.name
LEFT JOIN bench_functions f ON f.name = spec.name AND f.benchmark_id = s.id
"""

INSTALL_SUITES_SQL = f"""
WITH RECURSIVE {_GRIDS_CTE},
judged AS (
    SELECT *, CASE
        WHEN name IS NULL OR generate_function IS NULL OR hash_function IS NULL
            OR list_count(watched_paths) < len(watched_paths)
            OR request_id IN (SELECT request_id FROM specs WHERE spec.name IS NULL OR spec.x_label IS NULL)
            OR request_id IN (SELECT request_id FROM extras WHERE extra.x IS NULL) THEN 'incomplete'
        WHEN name IN (SELECT name FROM benchmarks)
            OR request_id > min(request_id) OVER (PARTITION BY name) THEN 'suite_exists'
        WHEN request_id IN (SELECT request_id FROM specs JOIN bench_functions f ON f.name = spec.name)
            OR request_id IN (
                SELECT b.request_id FROM specs a JOIN specs b
                ON a.spec.name = b.spec.name AND (a.request_id, a.entry_no) < (b.request_id, b.entry_no)
            ) THEN 'function_exists'
        WHEN request_id IN (
            SELECT e.request_id FROM extras e
            ANTI JOIN specs s ON s.request_id = e.request_id AND s.spec.name = e.extra.function_name
        ) THEN 'unknown_function'
        ELSE 'installed' END AS status
    FROM suite_requests
),
used_ids AS (
    SELECT id FROM benchmarks UNION SELECT benchmark_id FROM bench_functions UNION SELECT benchmark_id FROM results
),
installed AS (
    SELECT request_id, coalesce(len(function_specs), 0) AS n_functions, coalesce(len(watched_paths), 0) AS n_watched,
        (SELECT count(*) FROM grid WHERE grid.request_id = judged.request_id) AS n_tests,
        (SELECT coalesce(max(id), 0) FROM used_ids) + row_number() OVER (ORDER BY request_id) AS benchmark_id
    FROM judged WHERE status = 'installed'
)
SELECT * FROM (SELECT request_id, status FROM judged) LEFT JOIN installed USING (request_id)
"""

REGISTER_WATCHED_FILES_SQL = f"""
WITH entries AS (
    SELECT id AS benchmark_id, unnest(watched_paths) AS file_path, false AS added FROM benchmarks
    UNION ALL SELECT id, unnest(r.watched_paths), true FROM benchmarks JOIN suite_requests r USING (name)
)
SELECT benchmark_id, file_path, count(*) FILTER (NOT added) AS n_stored, count(*) FILTER (added) AS n_added,
    id AS stored_file_id,
    coalesce(id, {MAX_FILE_ID_SUBQUERY} + dense_rank() OVER (PARTITION BY id ORDER BY file_path)) AS file_id
FROM entries LEFT JOIN repo_files USING (file_path) WHERE file_path IS NOT NULL GROUP BY benchmark_id, file_path, id
"""

SUITE_TEST_SPECS_SQL = f"""
WITH {FEED_CTE},
specs AS (
    SELECT t.id AS test_id, s.name AS benchmark_name,
        row_number() OVER (PARTITION BY s.id ORDER BY t.id) AS suite_position,
        generate_function, hash_function, f.name AS function_name, x, y, hash_value, seed_value
    FROM tests t JOIN bench_functions f ON f.id = function_id JOIN benchmarks s ON s.id = benchmark_id
),
ids AS (SELECT id AS test_id FROM tests UNION SELECT test_id FROM runs WHERE test_id IS NOT NULL)
SELECT ids.test_id, suite_position IS NOT NULL AS known,
    (SELECT count(*) FROM runs WHERE runs.test_id = ids.test_id) AS n_runs, specs.* EXCLUDE (test_id)
FROM ids LEFT JOIN specs ON specs.test_id = ids.test_id
"""
