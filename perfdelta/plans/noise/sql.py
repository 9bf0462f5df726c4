"""DuckDB reference queries for the noise analyses."""

from perfdelta.plans.sql import CELL_KEYS, CELLS_CTE, MONTH_EXPR, PAIRS_CTE

SLOPE_OUTLIERS_SQL = f"""
WITH {CELLS_CTE},
centred AS (SELECT *, median(slope) OVER (PARTITION BY {CELL_KEYS}) AS median_slope FROM samples)
SELECT id AS result_id, system_config_id, commit_id, test_id, slope, median_slope,
    median(abs(slope - median_slope)) OVER cell AS mad, 0.6745 * (slope - median_slope) / nullif(mad, 0) AS score
FROM centred WINDOW cell AS (PARTITION BY {CELL_KEYS}) QUALIFY count(*) OVER cell >= 5 AND abs(score) > 3.5
"""

REPLICA_EFFECTS_SQL = f"""
WITH {CELLS_CTE},
centred AS (
    SELECT *, avg(slope) OVER (PARTITION BY {CELL_KEYS}) AS cell_mean,
        avg(slope) OVER replicas AS replica_mean, slope > min(slope) OVER replicas AS varies
    FROM samples WINDOW replicas AS (PARTITION BY {CELL_KEYS}, test_id)
),
squares AS (
    SELECT {CELL_KEYS}, count(*) AS n, count(DISTINCT test_id) AS n_replicas,
        sum((replica_mean - cell_mean) ** 2) AS b, sum((slope - replica_mean) ** 2) AS w
    FROM centred GROUP BY ALL HAVING n_replicas > 1 AND bool_or(varies)
)
SELECT * EXCLUDE (b, w), w / (b + w) AS within_share, sqrt((b + w) / (n - 1) / (w / (n - n_replicas))) AS inflation
FROM squares
"""

SYSTEM_NOISE_RANKING_SQL = f"""
WITH {CELLS_CTE},
noises AS (
    SELECT system_config_id, count(*) AS n, median(sd / mean) AS median_noise,
        quantile_cont(sd / mean, 0.9) AS p90_noise, rank() OVER (ORDER BY median_noise) AS noise_rank
    FROM cells SEMI JOIN system_configs ON id = system_config_id
    WHERE cells.n > 1 AND mean > 0 GROUP BY system_config_id
)
SELECT id AS system_config_id, try(cpu_info ->> 'brand') AS brand, coalesce(n, 0) AS n_cells,
    median_noise, p90_noise, noise_rank
FROM system_configs LEFT JOIN noises ON noises.system_config_id = id
"""

SYSTEM_DRIFT_SQL = f"""
WITH {CELLS_CTE},
dated AS (SELECT *, {MONTH_EXPR} AS month_start FROM samples WHERE slope > 0),
scaled AS (
    SELECT *, slope / median(slope) OVER cell AS multiple FROM dated WINDOW cell AS (PARTITION BY {CELL_KEYS})
    QUALIFY count(DISTINCT month_start) OVER cell > 1
)
SELECT system_config_id, month_start, count(*) AS n_results, count(DISTINCT ({CELL_KEYS})) AS n_cells,
    geomean(multiple) AS relative_time
FROM scaled GROUP BY ALL
"""

IDENTICAL_BINARY_CHANGES_SQL = f"""
WITH {PAIRS_CTE}, builds AS (SELECT DISTINCT * FROM compilations)
SELECT p.system_config_id, count(*) AS n_pairs, count(*) FILTER (a.executable_hash = b.executable_hash) AS n_controls,
    count(*) FILTER (a.executable_hash = b.executable_hash AND (slower OR faster)) AS n_false_alarms,
    n_false_alarms / nullif(n_controls, 0) AS false_alarm_rate
FROM pairs p
LEFT JOIN builds a ON a.system_config_id = p.system_config_id AND a.commit_id = p.parent_id
LEFT JOIN builds b ON b.system_config_id = p.system_config_id AND b.commit_id = p.commit_id
GROUP BY p.system_config_id
"""

SYSTEM_SPEED_RATIOS_SQL = f"""
WITH {CELLS_CTE}
SELECT a.system_config_id AS system_a, b.system_config_id AS system_b, function_id, count(*) AS n_cells,
    geomean(b.mean / a.mean) AS geo_ratio, count(*) FILTER (b.mean < a.mean) AS n_b_faster
FROM cells a JOIN cells b USING (benchmark_id, commit_id, function_id, x)
WHERE a.y IS NOT DISTINCT FROM b.y AND a.system_config_id < b.system_config_id AND a.mean > 0 AND b.mean > 0
GROUP BY ALL
"""
