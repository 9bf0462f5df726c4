"""DuckDB reference queries for the trend analyses."""

from perfdelta.plans.sql import (
    BASELINE_ID_SUBQUERY,
    CELL_KEYS,
    CELLS_CTE,
    PAIRS_CTE,
    SERIES_JOIN_CONDITION,
    SERIES_KEYS,
)

DRIFT_SINCE_BASELINE_SQL = f"""
WITH {CELLS_CTE},
later AS (
    SELECT b.*, a.mean AS baseline_slope FROM cells a JOIN cells b ON b.commit_id > a.commit_id AND {SERIES_JOIN_CONDITION}
    WHERE a.commit_id = {BASELINE_ID_SUBQUERY}
)
SELECT {SERIES_KEYS}, count(*) AS n_later, max(commit_id) AS latest_commit_id, baseline_slope,
    arg_max(mean, commit_id) AS latest_slope, latest_slope / nullif(baseline_slope, 0) AS ratio
FROM later GROUP BY {SERIES_KEYS}, baseline_slope
"""

PERFORMANCE_TIMELINE_SQL = f"""
WITH {CELLS_CTE}
SELECT {CELL_KEYS}, row_number() OVER series AS series_position, mean AS mean_slope,
    median(mean) OVER (series ROWS 4 PRECEDING) AS moving_median,
    min(if(mean > 0, mean, NULL)) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
    mean / best_before AS over_best
FROM cells WINDOW series AS (PARTITION BY {SERIES_KEYS} ORDER BY commit_id)
"""

BISECT_RANGES_SQL = f"""
WITH {CELLS_CTE},
gaps AS (
    SELECT {SERIES_KEYS}, commit_id AS to_commit_id, lag(commit_id) OVER series AS from_commit_id,
        mean / lag(mean) OVER series AS ratio
    FROM cells WINDOW series AS (PARTITION BY {SERIES_KEYS} ORDER BY commit_id)
    QUALIFY mean > 0 AND lag(mean) OVER series > 0 AND from_commit_id IS DISTINCT FROM parent_id
),
suspects AS (
    SELECT from_commit_id, to_commit_id, list(id ORDER BY id) AS ids
    FROM (SELECT DISTINCT from_commit_id, to_commit_id FROM gaps)
    JOIN commits ON id > from_commit_id AND id <= to_commit_id
    GROUP BY ALL
)
SELECT gaps.*, ratio >= 1.1 OR ratio <= 0.9 AS shifted, len(ids) AS n_suspects,
    ids[(n_suspects + 1) // 2] AS probe_commit_id
FROM gaps JOIN suspects USING (from_commit_id, to_commit_id)
"""

REGRESSION_RECOVERY_SQL = f"""
WITH {PAIRS_CTE},
slow_downs AS (
    SELECT {CELL_KEYS}, (
        SELECT min(a.commit_id) FROM cells a
        WHERE a.commit_id > b.commit_id AND a.mean > 0 AND a.mean <= 1.02 * b.a_mean AND {SERIES_JOIN_CONDITION}
    ) AS recovered_commit_id
    FROM pairs b WHERE slower
)
SELECT b.*, count(*) AS n_slow_cells
FROM slow_downs b JOIN cells a
    ON a.commit_id >= b.commit_id AND (a.commit_id < recovered_commit_id) IS NOT FALSE AND {SERIES_JOIN_CONDITION}
GROUP BY ALL
"""

SCALING_EXPONENTS_SQL = f"""
WITH {CELLS_CTE},
sized AS (SELECT *, x::DOUBLE * coalesce(y, 1) AS amount FROM cells WHERE mean > 0 AND x > 0 AND coalesce(y, 1) > 0),
fits AS (
    SELECT benchmark_id, system_config_id, function_id, commit_id, parent_id, count(*) AS n_cells,
        regr_slope(ln(mean), ln(amount)) AS exponent, exp(regr_intercept(ln(mean), ln(amount))) AS unit_slope
    FROM sized GROUP BY ALL HAVING count(DISTINCT amount) > 1
)
SELECT b.* EXCLUDE (parent_id), a.exponent AS parent_exponent
FROM fits b LEFT JOIN fits a ON a.commit_id = b.parent_id
    AND (a.benchmark_id, a.system_config_id, a.function_id) = (b.benchmark_id, b.system_config_id, b.function_id)
"""
