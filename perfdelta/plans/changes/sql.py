"""DuckDB reference queries for the change analyses."""

from perfdelta.plans.sql import (
    CELL_KEYS,
    CELLS_CTE,
    PAIRS_CTE,
    SERIES_JOIN_CONDITION,
    WATCHES_CTE,
)

COMMIT_VERDICTS_SQL = f"""
WITH {PAIRS_CTE}
SELECT commit_id, benchmark_id, count(*) AS n_pairs,
    count(*) FILTER (slower) AS n_slower, count(*) FILTER (faster) AS n_faster, geomean(ratio) AS geo_ratio,
    CASE WHEN n_slower = 0 THEN if(n_faster = 0, 'unchanged', 'faster') ELSE if(n_faster = 0, 'slower', 'mixed') END
        AS verdict
FROM pairs GROUP BY commit_id, benchmark_id
"""

CROSS_SYSTEM_AGREEMENT_SQL = f"""
WITH {PAIRS_CTE}
SELECT commit_id, benchmark_id, function_id, x, y, count(*) AS n_systems,
    count(*) FILTER (slower) AS n_slower, count(*) FILTER (faster) AS n_faster,
    CASE WHEN n_systems = 1 THEN 'single' WHEN n_slower * n_faster > 0 THEN 'opposed'
        WHEN bool_and(slower OR faster) THEN 'all' ELSE 'some' END AS agreement,
    array_to_string(
        list_sort(list(DISTINCT coalesce(try(cpu_info ->> 'arch'), '<unknown>')) FILTER (slower OR faster)), ','
    ) AS moved_archs
FROM pairs LEFT JOIN system_configs ON id = system_config_id
GROUP BY commit_id, benchmark_id, function_id, x, y HAVING bool_or(slower OR faster)
"""

CHANGE_BY_SIZE_SQL = f"""
WITH {PAIRS_CTE},
sizes AS (
    SELECT commit_id, p.benchmark_id, function_id, x, y, x_label, y_label,
        count(*) AS n_systems, geomean(ratio) AS geo_ratio
    FROM pairs p JOIN bench_functions ON id = function_id WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT *, exp(avg(ln(geo_ratio)) OVER (PARTITION BY commit_id, benchmark_id, function_id)) AS function_ratio FROM sizes
"""

REPORT_BLIND_SPOTS_SQL = f"""
WITH {CELLS_CTE}, {WATCHES_CTE},
states AS (
    SELECT b.*, CASE WHEN a.n IS NULL THEN 'unpaired' WHEN 1 IN (a.n, b.n) THEN 'single'
        WHEN a.sd = 0 AND b.sd = 0 THEN 'flat' ELSE 'scored' END AS state
    FROM cells b LEFT JOIN cells a ON a.commit_id = b.parent_id AND {SERIES_JOIN_CONDITION}
)
SELECT system_config_id, benchmark_id, commit_id,
    count(*) FILTER (state = 'unpaired') AS n_unpaired, count(*) FILTER (state = 'single') AS n_single,
    count(*) FILTER (state = 'flat') AS n_flat, count(*) FILTER (state = 'scored') AS n_scored,
    EXISTS (FROM touches t WHERE t.benchmark_id = s.benchmark_id AND t.commit_id = s.commit_id) AS touches_suite
FROM states s GROUP BY system_config_id, benchmark_id, commit_id HAVING n_scored < count(*)
"""

RANK_TEST_CHANGES_SQL = f"""
WITH {CELLS_CTE},
combinations AS (
    SELECT b.*, a.id AS a_id, a.slope AS a_slope
    FROM samples b JOIN samples a ON a.commit_id = b.parent_id AND {SERIES_JOIN_CONDITION}
)
SELECT {CELL_KEYS}, count(DISTINCT a_id) AS a_n, count(DISTINCT id) AS b_n,
    median(a_slope) AS a_median, median(slope) AS b_median,
    count(*) FILTER (slope > a_slope) + count(*) FILTER (slope = a_slope) / 2 AS u_statistic,
    2 * u_statistic / count(*) - 1 AS cliffs_delta
FROM combinations GROUP BY {CELL_KEYS}
"""

BACKTEST_RESULT_TARGET_SQL = f"""
WITH {PAIRS_CTE},
kept AS (
    SELECT {CELL_KEYS}, parent_id, target, count(*) AS n, avg(slope) AS mean, sum(benchmark_duration_us) AS duration_us,
        if(min(slope) = max(slope) AND n > 1, 0, var_samp(slope)) AS variance
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {CELL_KEYS}, test_id ORDER BY result_at, id) AS turn FROM samples
    ) JOIN range(1, 11) targets(target) ON turn <= target
    GROUP BY {CELL_KEYS}, parent_id, target
),
flags AS (
    SELECT b.system_config_id, b.target, p.slower::INT - p.faster::INT AS final,
        sqrt(((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)) AS noise,
        if(a.mean > 0 AND noise > 0 AND abs(b.mean - a.mean) >= greatest(0.05 * a.mean, 3 * noise),
            sign(b.mean - a.mean), 0) AS flag
    FROM kept b JOIN kept a ON a.commit_id = b.parent_id AND a.target = b.target AND {SERIES_JOIN_CONDITION}
    JOIN pairs p ON p.commit_id = b.commit_id AND {SERIES_JOIN_CONDITION.replace("a.", "p.")}
)
FROM (
    SELECT system_config_id, target, sum(n)::BIGINT AS n_results, sum(duration_us)::BIGINT AS duration_us
    FROM kept GROUP BY ALL
) JOIN (
    SELECT system_config_id, target, count(*) FILTER (flag != 0 AND flag = final) AS n_confirmed,
        count(*) FILTER (flag != 0) - n_confirmed AS n_false, count(*) FILTER (final != 0) - n_confirmed AS n_missed
    FROM flags GROUP BY system_config_id, target
) USING (system_config_id, target)
"""
