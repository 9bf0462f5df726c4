"""DuckDB reference queries for the ancestry jobs, based on the transitive closure of the commit tree."""

from perfdelta.plans.sql import (
    BASELINE_ID_SUBQUERY,
    CELL_KEYS,
    CELLS_CTE,
    PAIRS_CTE,
    SERIES_JOIN_CONDITION,
)

_LINEAGE_CTES = f"""{PAIRS_CTE},
rooted(id) AS (
    SELECT id FROM parents WHERE parent_id IS NULL
    UNION ALL SELECT p.id FROM parents p JOIN rooted r ON r.id = p.parent_id
),
lineage(id, ancestor, distance) AS (
    SELECT id, id, 0::BIGINT FROM rooted
    UNION ALL
    SELECT l.id, parent_id, distance + 1 FROM lineage l JOIN parents p ON p.id = ancestor WHERE parent_id IS NOT NULL
),
depths AS (SELECT id, arg_max(ancestor, distance) AS root_id, max(distance) AS depth FROM lineage GROUP BY id)"""

COMMIT_DEPTHS_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTES}
SELECT d.id AS commit_id, root_id, depth, count(*) - 1 AS n_descendants
FROM depths d JOIN lineage ON ancestor = d.id GROUP BY ALL
"""

BASELINE_ANCESTRY_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTES},
related AS (
    SELECT id, if(distance = 0, 'baseline', 'descendant') AS kind, distance FROM lineage WHERE ancestor = {BASELINE_ID_SUBQUERY}
    UNION ALL SELECT ancestor, 'ancestor', distance FROM lineage WHERE id = {BASELINE_ID_SUBQUERY} AND distance > 0
)
SELECT id AS commit_id, coalesce(kind, 'other') AS relation, distance,
    (id > {BASELINE_ID_SUBQUERY}) = (relation = 'descendant') AS id_rule_agrees
FROM rooted LEFT JOIN related USING (id) WHERE EXISTS (FROM related)
"""

BRANCH_FORK_POINTS_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTES},
main_line AS (SELECT ancestor FROM lineage WHERE id IN (SELECT max(id) FROM depths GROUP BY root_id)),
sides AS (
    SELECT id AS commit_id, max(distance) + 1 AS steps, arg_max(ancestor, distance) AS branch_start_id
    FROM lineage ANTI JOIN main_line USING (ancestor) GROUP BY id
)
SELECT commit_id, parent_id AS fork_commit_id, steps AS distance, branch_start_id,
    NOT EXISTS (FROM parents p WHERE p.parent_id = commit_id) AS is_tip
FROM sides JOIN parents ON id = branch_start_id
"""

BRANCH_CHANGES_SQL = f"""
WITH {CELLS_CTE},
compared AS (
    SELECT b.*, fork_commit_id, distance, a.mean AS a_mean,
        sqrt(((a.n - 1) * a.sd ** 2 + (b.n - 1) * b.sd ** 2) / (a.n + b.n - 2)) AS pooled
    FROM cells b JOIN ({BRANCH_FORK_POINTS_SQL}) USING (commit_id)
    JOIN cells a ON a.commit_id = fork_commit_id AND {SERIES_JOIN_CONDITION}
)
SELECT {CELL_KEYS}, fork_commit_id, distance, if(least(mean, a_mean) > 0, mean / a_mean, NULL) AS ratio,
    abs(mean - a_mean) / nullif(pooled, 0) AS sigmas,
    (a_mean > 0 AND sigmas >= 3 AND mean >= 1.05 * a_mean) IS TRUE AS slower,
    (a_mean > 0 AND sigmas >= 3 AND mean <= 0.95 * a_mean) IS TRUE AS faster
FROM compared
"""

NEAREST_MEASURED_ANCESTOR_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTES},
candidates AS (
    SELECT b.*, a.commit_id AS ancestor_commit_id, distance, b.mean / nullif(a.mean, 0) AS ratio
    FROM cells b JOIN cells a ON {SERIES_JOIN_CONDITION}
    JOIN lineage ON id = b.commit_id AND ancestor = a.commit_id AND distance > 0
    UNION ALL BY NAME FROM cells WHERE commit_id IN (FROM rooted)
)
SELECT {CELL_KEYS}, ancestor_commit_id, distance, ratio FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY {CELL_KEYS} ORDER BY distance NULLS LAST
) = 1
"""

CUMULATIVE_SUITE_CHANGE_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTES},
steps AS (SELECT benchmark_id, commit_id, geomean(ratio) AS step_ratio FROM pairs WHERE ratio IS NOT NULL GROUP BY ALL)
SELECT b.*, count(*) AS n_steps, product(a.step_ratio) AS time_index
FROM steps b JOIN lineage ON id = b.commit_id JOIN steps a ON a.commit_id = ancestor AND a.benchmark_id = b.benchmark_id
GROUP BY ALL
"""
