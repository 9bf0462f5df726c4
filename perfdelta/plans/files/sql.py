"""DuckDB reference queries for the file analyses."""

from perfdelta.plans.sql import PAIRS_CTE, WATCHES_CTE

FILE_REGRESSION_BLAME_SQL = f"""
WITH {PAIRS_CTE}, {WATCHES_CTE},
compared AS (SELECT commit_id, bool_or(slower) AS regressed FROM pairs GROUP BY ALL),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY commit_id) AS part FROM links JOIN compared USING (commit_id))
SELECT file_id, file_path, count(*) AS n_compared, count(*) FILTER (regressed) AS n_regressed,
    sum(if(regressed, part, 0)) AS blame
FROM shares GROUP BY ALL
"""

WATCH_LIST_SUGGESTIONS_SQL = f"""
WITH {WATCHES_CTE},
together AS (
    SELECT benchmark_id, file_id, file_path, count(*) AS n_together
    FROM links JOIN touches USING (commit_id) ANTI JOIN watches USING (benchmark_id, file_path)
    GROUP BY ALL HAVING n_together >= 2
)
SELECT together.*, n_together / file_commits AS confidence,
    confidence / (suite_commits / (SELECT count(DISTINCT commit_id) FROM links)) AS lift
FROM together
JOIN (SELECT file_id, count(*) AS file_commits FROM links GROUP BY ALL) USING (file_id)
JOIN (SELECT benchmark_id, count(*) AS suite_commits FROM touches GROUP BY ALL) USING (benchmark_id)
"""

WATCH_COVERAGE_BY_FOLDER_SQL = f"""
WITH {WATCHES_CTE},
prefixes AS (
    SELECT id AS file_id, file_path IN (SELECT file_path FROM watches) AS watched,
        substr(file_path, 1, unnest(range(len(file_path) + 1))) AS folder
    FROM repo_files
)
SELECT folder, count(DISTINCT file_id) AS n_files, count(DISTINCT file_id) FILTER (watched) AS n_watched,
    count(DISTINCT commit_id) AS n_commits,
    count(DISTINCT commit_id) FILTER (commit_id NOT IN (SELECT commit_id FROM touches)) AS n_unwatched_commits
FROM prefixes LEFT JOIN links USING (file_id) WHERE folder = '' OR ends_with(folder, '/') GROUP BY folder
"""

COCHANGE_GROUPS_SQL = f"""
WITH RECURSIVE {WATCHES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS n FROM links),
ties AS (
    SELECT a.file_id AS near, b.file_id AS far FROM counted a JOIN counted b USING (commit_id)
    GROUP BY near, far, a.n, b.n HAVING count(*) >= 2 AND 4 * count(*) >= a.n + b.n - count(*)
),
connected(file_id, member) AS (
    SELECT id, id FROM repo_files UNION SELECT file_id, far FROM connected JOIN ties ON near = member
)
SELECT file_id, min(member) AS group_id, count(*) AS group_size,
    bool_or(file_path IN (SELECT file_path FROM watches)) IS TRUE AS group_watched
FROM connected JOIN repo_files ON id = member GROUP BY file_id
"""
