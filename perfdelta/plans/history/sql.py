"""DuckDB reference queries for the history jobs."""

from perfdelta.plans.sql import MAX_FILE_ID_SUBQUERY, LOG_CTE, WATCHES_CTE

PARSE_COMMIT_LOG_SQL = f"""
WITH {LOG_CTE}
SELECT * EXCLUDE (accepted) FROM (FROM headers UNION ALL BY NAME FROM path_lines)
"""

RESOLVE_COMMIT_HASHES_SQL = f"""
WITH {LOG_CTE},
words AS (
    SELECT commit_hash, true AS as_commit FROM headers
    UNION ALL SELECT unnest(string_split(parent_hash, ' ')), false FROM headers
)
SELECT commit_hash, id AS commit_id,
    count(*) FILTER (as_commit) AS n_as_commit, count(*) FILTER (NOT as_commit) AS n_as_parent
FROM words LEFT JOIN commits USING (commit_hash) WHERE commit_hash != '' GROUP BY ALL
"""

ENCODE_FILE_PATHS_SQL = f"""
WITH {LOG_CTE},
mentions AS (SELECT file_path, count(*) AS n FROM path_lines GROUP BY ALL)
SELECT file_path, id AS stored_id, coalesce(n, 0) AS n_mentions,
    coalesce(id, {MAX_FILE_ID_SUBQUERY} + row_number() OVER (PARTITION BY id ORDER BY file_path)) AS file_id
FROM repo_files FULL JOIN mentions USING (file_path)
"""

IMPORT_HISTORY_SQL = rf"""
WITH {LOG_CTE},
described AS (
    SELECT h.*, list_filter(commit_objects, lambda o: o.commit_hash = h.commit_hash)[1] AS object
    FROM new_headers h JOIN history_exports USING (chunk_no)
)
SELECT (SELECT coalesce(max(id), 0) FROM commits) + row_number() OVER (ORDER BY ordinal DESC) AS id,
    commit_hash, parent_hash,
    substr(regexp_replace(translate(coalesce(object.message, ''), '\"', ''), '[\s\x0B\x85\pZ]+', ' ', 'g'), 1, 80)
        AS summary,
    to_timestamp(if(object.epoch BETWEEN -62135596800 AND 253402300799, object.epoch, NULL)) AS commit_time,
    (SELECT count(*) FROM new_paths p WHERE p.commit_hash = d.commit_hash) AS n_files,
    (SELECT count(*) FROM new_paths p ANTI JOIN repo_files USING (file_path) WHERE p.commit_hash = d.commit_hash)
        AS n_new_files
FROM described d
"""

RESUME_HISTORY_IMPORT_SQL = f"""
WITH {LOG_CTE}, {WATCHES_CTE}
SELECT commit_hash, file_path, false AS is_new FROM links JOIN commits ON id = commit_id
UNION ALL SELECT commit_hash, file_path, true FROM new_paths
"""

LOAD_STAGING_CSV_SQL = f"""
WITH {WATCHES_CTE}
SELECT 'file' AS record_kind, commit_hash, file_path FROM links JOIN commits ON id = commit_id
UNION ALL BY NAME
SELECT 'commit' AS record_kind, commit_hash, row_number() OVER (ORDER BY id DESC) AS ordinal, parent_hash, summary,
    floor(epoch(commit_time))::BIGINT AS epoch
FROM commits
"""

IMPORT_LOG_FOLDER_SQL = f"""
WITH {LOG_CTE}
SELECT commit_hash, file_path, commit_id, parent_hash,
    file_path NOT IN (SELECT file_path FROM repo_files) AS is_new_path
FROM (SELECT *, (SELECT max(id) FROM commits) + row_number() OVER (ORDER BY ordinal DESC) AS commit_id FROM new_headers)
LEFT JOIN new_paths USING (commit_hash)
"""
