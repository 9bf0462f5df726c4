"""DuckDB reference queries for the data that the release jobs return and write."""

from perfdelta.plans.sql import CELLS_CTE, PAIRS_CTE, SERIES_JOIN_CONDITION

_TAGS_CTE = "tags AS (FROM release_tags QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1)"

COMPARE_TWO_COMMITS_SQL = f"""
WITH {CELLS_CTE}, {_TAGS_CTE},
refs AS (
    SELECT name AS ref, c.id FROM tags JOIN commits c USING (commit_hash)
    UNION SELECT commit_hash, id FROM commits WHERE commit_hash NOT IN (SELECT name FROM tags)
)
SELECT request_id, b.benchmark_id, b.system_config_id, b.function_id, b.x, b.y, b.measure_type,
    a.commit_id AS a_commit_id, b.commit_id AS b_commit_id, a.n AS a_n, b.n AS b_n,
    a.mean / 1e6 AS a_avg, b.mean / 1e6 AS b_avg,
    sqrt(((a.n - 1) * a.sd ** 2 + (b.n - 1) * b.sd ** 2) / (a.n + b.n - 2)) / 1e6 AS pooled_stddev,
    b_avg - a_avg AS abs_diff, 100 * (b_avg / nullif(a_avg, 0) - 1) AS rel_diff,
    abs(abs_diff) / nullif(pooled_stddev, 0) AS sigmas
FROM comparison_requests
JOIN refs base ON base.ref = base_ref JOIN refs head ON head.ref = head_ref
JOIN all_cells a ON a.commit_id = base.id
JOIN all_cells b ON b.commit_id = head.id AND a.measure_type = b.measure_type AND {SERIES_JOIN_CONDITION}
"""

_RANGES_CTE = f"""{PAIRS_CTE}, {_TAGS_CTE},
releases AS (SELECT name, c.id AS commit_id FROM tags JOIN commits c USING (commit_hash)),
rooted AS (
    SELECT id FROM parents WHERE parent_id IS NULL UNION SELECT p.id FROM parents p JOIN rooted r ON p.parent_id = r.id
),
ranges AS (
    SELECT name, commit_id, id, parent_id FROM releases JOIN parents ON id = commit_id SEMI JOIN rooted USING (id)
    UNION ALL
    SELECT name, commit_id, p.id, p.parent_id FROM ranges r JOIN parents p ON p.id = r.parent_id
    WHERE p.id NOT IN (SELECT commit_id FROM releases)
)"""

RELEASE_SPEED_NOTES_SQL = f"""
WITH RECURSIVE {_RANGES_CTE},
verdicts AS (SELECT commit_id AS id, bool_or(slower) AS slower, bool_or(faster) AS faster FROM pairs GROUP BY ALL),
first_names AS (SELECT commit_id AS parent_id, min(name) AS first_name FROM releases GROUP BY ALL)
SELECT name, commit_id, min(first_name) AS previous_name, count(*) AS n_commits, count(slower) AS n_compared,
    count(*) FILTER (slower) AS n_slower, count(*) FILTER (faster) AS n_faster
FROM ranges LEFT JOIN verdicts USING (id) LEFT JOIN first_names USING (parent_id) GROUP BY name, commit_id
"""

RELEASE_CHANGES_SQL = f"""
WITH RECURSIVE {_RANGES_CTE}
SELECT name, p.commit_id, commit_hash, summary, benchmark_id, bool_or(slower) AS slower, bool_or(faster) AS faster
FROM ranges JOIN commits USING (id) JOIN pairs p ON p.commit_id = id WHERE p.slower OR p.faster GROUP BY ALL
"""
