"""Shared fragments for the DuckDB reference queries that define each job's expected output.

This SQL favors clarity over performance. Each ``*_CTE`` constant is a list of common table expressions.
"""

from perfdelta.settings import DEFAULT_BASELINE

SERIES_KEYS = "benchmark_id, system_config_id, function_id, x, y"
CELL_KEYS = f"{SERIES_KEYS}, commit_id"
MONTH_EXPR = "date_trunc('month', make_timestamp(epoch_us(result_at)))::DATE"
BASELINE_ID_SUBQUERY = (
    f"(SELECT id FROM commits WHERE commit_hash = '{DEFAULT_BASELINE}')"
)

SERIES_JOIN_CONDITION = """a.benchmark_id = b.benchmark_id AND a.system_config_id = b.system_config_id
        AND a.function_id = b.function_id AND a.x = b.x AND a.y IS NOT DISTINCT FROM b.y"""

CELLS_CTE = f"""
parents AS (
    SELECT c.id, p.id AS parent_id FROM commits c LEFT JOIN commits p ON p.commit_hash = c.parent_hash
),
all_samples AS (
    SELECT r.* EXCLUDE (x, y), t.function_id, t.x, t.y, c.parent_id
    FROM results r JOIN tests t ON t.id = r.test_id JOIN parents c ON c.id = r.commit_id
    WHERE isfinite(slope)
),
samples AS (FROM all_samples WHERE measure_type = 'time'),
all_cells AS (
    SELECT {CELL_KEYS}, measure_type, parent_id, count(*) AS n,
        if(min(slope) = max(slope), min(slope), avg(slope)) AS mean,
        if(min(slope) = max(slope) AND n > 1, 0, stddev_samp(slope)) AS sd
    FROM all_samples GROUP BY {CELL_KEYS}, measure_type, parent_id
),
cells AS (FROM all_cells WHERE measure_type = 'time')"""

PAIRS_CTE = f"""{CELLS_CTE},
all_pairs AS (
    SELECT b.* EXCLUDE (n, mean, sd), a.n AS a_n, b.n AS b_n, a.mean AS a_mean, b.mean AS b_mean,
        a.sd AS a_sd, b.sd AS b_sd,
        sqrt(((a.n - 1) * a.sd ** 2 + (b.n - 1) * b.sd ** 2) / (a.n + b.n - 2)) AS pooled,
        if(a.mean > 0 AND b.mean > 0, b.mean / a.mean, NULL) AS ratio,
        (a.mean > 0 AND pooled > 0 AND b.mean >= 1.05 * a.mean AND b.mean >= a.mean + 3 * pooled) IS TRUE AS slower,
        (a.mean > 0 AND pooled > 0 AND b.mean <= 0.95 * a.mean AND b.mean <= a.mean - 3 * pooled) IS TRUE AS faster
    FROM all_cells a JOIN all_cells b
        ON a.commit_id = b.parent_id AND a.measure_type = b.measure_type AND {SERIES_JOIN_CONDITION}
),
pairs AS (FROM all_pairs WHERE measure_type = 'time')"""

REPORT_CTE = f"""{PAIRS_CTE},
report AS (
    SELECT commit_id, commit_hash, summary, s.name AS benchmark_name, system_config_id, f.name AS function_name, x, y,
        a_n, b_n, a_mean / 1e6 AS a_avg, b_mean / 1e6 AS b_avg, pooled / 1e6 AS pooled_stddev,
        b_avg - a_avg AS abs_diff,
        round(printf('%.14e', b_avg / nullif(a_avg, 0) - 1)::DECIMAL(34, 20) * 100)::DOUBLE AS rel_diff,
        round_even(abs(abs_diff) / nullif(pooled_stddev, 0), 0) AS sigmas
    FROM pairs p
    JOIN commits c ON c.id = p.commit_id
    JOIN benchmarks s ON s.id = p.benchmark_id
    JOIN bench_functions f ON f.id = p.function_id
)"""

LOG_CTE = r"""
split_chunks AS (SELECT chunk_no, regexp_split_to_array(log_text, '\r?\n') AS lines FROM history_exports),
raw_lines AS (SELECT chunk_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split_chunks),
headers AS (
    SELECT chunk_no, line_no, row_number() OVER (ORDER BY chunk_no, line_no) AS ordinal,
        line[:40] AS commit_hash, nullif(line[42:], '') AS parent_hash,
        regexp_full_match(parent_hash, '[0-9a-f]{40}') IS NOT FALSE AS accepted
    FROM raw_lines WHERE regexp_full_match(line, '(?s)[0-9a-f]{40}( .*)?')
),
path_lines AS (
    SELECT h.* REPLACE (l.line_no AS line_no), l.line AS file_path
    FROM raw_lines l ASOF JOIN headers h ON l.chunk_no = h.chunk_no AND l.line_no >= h.line_no
    WHERE l.line != '' AND l.line_no != h.line_no
),
new_headers AS (
    FROM headers WHERE accepted AND commit_hash NOT IN (SELECT commit_hash FROM commits)
    QUALIFY ordinal = max(ordinal) OVER (PARTITION BY commit_hash)
),
new_paths AS (
    SELECT DISTINCT commit_hash, file_path FROM path_lines SEMI JOIN new_headers USING (commit_hash) WHERE accepted
)"""

WATCHES_CTE = """
watches AS (SELECT DISTINCT id AS benchmark_id, unnest(watched_paths) AS file_path FROM benchmarks),
links AS (
    SELECT DISTINCT commit_id, file_id, file_path
    FROM commit_files JOIN commits c ON c.id = commit_id JOIN repo_files f ON f.id = file_id
),
touches AS (SELECT DISTINCT benchmark_id, commit_id FROM links JOIN watches USING (file_path)),
suite_tests AS (SELECT benchmark_id, t.id AS test_id FROM tests t JOIN bench_functions f ON f.id = function_id)"""

SLOTS_CTE = f"""{WATCHES_CTE},
affected AS (
    SELECT benchmark_id, commit_hash, parent_hash
    FROM touches JOIN commits ON id = commit_id WHERE id > {BASELINE_ID_SUBQUERY}
),
required AS (
    SELECT benchmark_id, c.id AS commit_id, c.commit_hash,
        bool_or(c.commit_hash = a.commit_hash) AS is_affected,
        bool_or(c.commit_hash = a.parent_hash) IS TRUE AS is_parent
    FROM affected a JOIN commits c ON c.commit_hash IN (a.commit_hash, a.parent_hash) GROUP BY ALL
),
counts AS (SELECT system_config_id, benchmark_id, commit_id, test_id, count(*) AS n FROM results GROUP BY ALL),
slots AS (
    SELECT system_config_id, benchmark_id, commit_id, commit_hash, test_id, coalesce(n, 0) AS n
    FROM (SELECT id AS system_config_id FROM system_configs)
    CROSS JOIN (required JOIN suite_tests USING (benchmark_id))
    LEFT JOIN counts USING (system_config_id, benchmark_id, commit_id, test_id)
)"""

FEED_CTE = """
feed AS (SELECT DISTINCT ON (message_key) * FROM runner_feed),
runs AS (FROM feed WHERE kind = 'run'),
stored_builds AS (
    FROM feed WHERE kind = 'build'
        AND system_config_id IN (SELECT id FROM system_configs) AND commit_id IN (SELECT id FROM commits)
)"""

FITS_CTE = f"""{FEED_CTE},
points AS (SELECT message_key, unnest(x) AS x, unnest(y) AS y FROM runs),
fittable AS (
    SELECT message_key FROM points GROUP BY ALL
    HAVING bool_and((isfinite(x) AND isfinite(y)) IS TRUE) AND min(x) < max(x)
),
fits AS (
    SELECT message_key, count(*) AS n, if(min(y) = max(y), 0, regr_slope(y, x)) AS slope,
        regr_intercept(y, x) AS intercept, if(min(y) = max(y), 1, regr_r2(y, x)) AS r_squared
    FROM points SEMI JOIN fittable USING (message_key) GROUP BY message_key
),
valid_runs AS (
    SELECT message_key, measure_type, slope, intercept, r_squared, iterations, benchmark_id, system_config_id,
        commit_id, test_id, epoch_us(ended_at) - epoch_us(started_at) AS benchmark_duration_us
    FROM runs JOIN fits USING (message_key)
    WHERE system_config_id IN (SELECT id FROM system_configs) AND commit_id IN (SELECT id FROM commits)
        AND benchmark_id IN (SELECT id FROM benchmarks) AND test_id IN (SELECT id FROM tests)
        AND measure_type IN ('time', 'cycles') AND iterations IS NOT NULL AND benchmark_duration_us IS NOT NULL
)"""

GOLDEN_CTE = f"""{FEED_CTE},
first_answers AS (
    FROM runs WHERE hash_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY sent_at, message_key) = 1
),
golden AS (
    SELECT t.id AS test_id, coalesce(t.hash_value, r.hash_value) AS golden,
        if(t.hash_value IS NULL, r.message_key, NULL) AS recorded_from
    FROM tests t LEFT JOIN first_answers r ON r.test_id = t.id
)"""

MAX_FILE_ID_SUBQUERY = "(SELECT coalesce(max(id), 0) FROM (SELECT id FROM repo_files UNION SELECT file_id FROM commit_files))"
