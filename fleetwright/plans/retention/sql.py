"""DuckDB SQL equivalents of the retention queries."""

LATEST_PER_GROUP = """
SELECT job_id, max(execution_date) AS execution_date FROM job_runs
WHERE NOT external_trigger GROUP BY job_id
"""

_HISTORY_CTES = f"""
latest AS ({LATEST_PER_GROUP}),
runs AS (
    SELECT * EXCLUDE (tasks), execution_date IN (SELECT execution_date FROM latest) AS protected
    FROM job_runs
),
tasks AS (
    SELECT id AS run, job_id, CAST(generate_subscripts(tasks, 1) AS INT) AS position,
           unnest(tasks, recursive := true)
    FROM job_runs
),
tags AS (
    SELECT job_id, CAST(generate_subscripts(tags, 1) AS INT) AS position, unnest(tags) AS tag,
           last_seen
    FROM job_defs
)"""

_TWO_DAYS_AGO = "TIMESTAMP '2023-08-18'"

RETENTION_PURGE = (
    f"WITH {_HISTORY_CTES} SELECT * FROM tasks WHERE start_date <= {_TWO_DAYS_AGO}"
)

RETENTION_KEEP_LAST = f"""
WITH {_HISTORY_CTES}
SELECT * EXCLUDE (protected) FROM runs WHERE execution_date <= {_TWO_DAYS_AGO} AND NOT protected
"""

RETENTION_CASCADE = f"""
WITH {_HISTORY_CTES} SELECT * EXCLUDE (last_seen) FROM tags WHERE last_seen <= {_TWO_DAYS_AGO}
"""

METADATA_RETENTION = f"""
WITH {_HISTORY_CTES}
SELECT 'runs' AS table_name, CAST(id AS VARCHAR) AS owner, 0 AS position, execution_date AS age_ts
FROM runs WHERE execution_date > {_TWO_DAYS_AGO} OR protected
UNION ALL
SELECT 'tasks', CAST(run AS VARCHAR), position, start_date FROM tasks
WHERE (start_date <= {_TWO_DAYS_AGO}) IS NOT TRUE
UNION ALL
SELECT 'jobs', job_id, 0, last_seen FROM job_defs WHERE (last_seen <= {_TWO_DAYS_AGO}) IS NOT TRUE
UNION ALL
SELECT 'tags', job_id, position, NULL FROM tags WHERE (last_seen <= {_TWO_DAYS_AGO}) IS NOT TRUE
"""

METADATA_CLEAN_PER_JOB = f"""
WITH {_HISTORY_CTES},
deleted_runs AS (
    SELECT id FROM job_runs r LEFT JOIN latest USING (job_id)
    WHERE r.execution_date < TIMESTAMP '2023-08-18 07:00:00'
      AND (NOT external_trigger AND r.execution_date = latest.execution_date) IS NOT TRUE
),
verdicts AS (
    SELECT 'runs' AS table_name, job_id, id IN (SELECT id FROM deleted_runs) AS deleted FROM runs
    UNION ALL
    SELECT 'tasks', job_id,
           start_date < TIMESTAMP '2023-08-18 07:00:00' OR run IN (SELECT id FROM deleted_runs)
    FROM tasks
    UNION ALL SELECT 'jobs', job_id, last_seen < TIMESTAMP '2023-08-18 07:00:00' FROM job_defs
    UNION ALL SELECT 'tags', job_id, last_seen < TIMESTAMP '2023-08-18 07:00:00' FROM tags
)
SELECT table_name, job_id, count(*) FILTER (deleted IS NOT TRUE) AS kept_rows,
       count(*) FILTER (deleted) AS deleted_rows
FROM verdicts GROUP BY ALL
"""

RETENTION_DRY_RUN = f"""
WITH {_HISTORY_CTES},
aged AS (
    SELECT 'runs' AS target, CASE WHEN NOT protected THEN execution_date END AS since FROM runs
    UNION ALL SELECT 'tasks', start_date FROM tasks
    UNION ALL SELECT 'jobs', last_seen FROM job_defs
    UNION ALL SELECT 'tags', last_seen FROM tags
    UNION ALL SELECT 'files', CASE WHEN contains(path, '/') THEN mtime + INTERVAL 1 DAY END
              FROM log_files WHERE NOT is_dir
)
SELECT t.target, max_age_days, count(aged.target) AS total_rows,
       count(*) FILTER (since <= TIMESTAMP '2023-08-20' - to_days(max_age_days)) AS expired_rows
FROM unnest([2, 7, 30]) a(max_age_days),
     unnest(['runs', 'tasks', 'jobs', 'tags', 'files']) t(target)
LEFT JOIN aged ON aged.target = t.target
GROUP BY ALL
"""

RETENTION_REPORT = f"""
SELECT target AS table_name, total_rows, expired_rows FROM ({RETENTION_DRY_RUN})
WHERE max_age_days = 2 AND target <> 'files'
"""

RETENTION_MULTI_TABLE = f"""
SELECT table_name, total_rows, CAST(coalesce(sum(deleted_rows), 0) AS BIGINT) AS expired_rows
FROM ({RETENTION_REPORT}) LEFT JOIN ({METADATA_CLEAN_PER_JOB}) USING (table_name)
GROUP BY table_name, total_rows
"""

_LOG_ENTRIES_CTE = """
entries AS (
    SELECT *, CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') END AS parent,
           (NOT is_dir AND contains(path, '/') AND mtime <= TIMESTAMP '2023-08-17') IS TRUE
               AS expired
    FROM log_files
)"""

LOG_CLEANUP = f"""
WITH {_LOG_ENTRIES_CTE},
after_first AS (SELECT * FROM entries WHERE NOT expired),
second AS (
    SELECT * FROM after_first d ANTI JOIN after_first c ON c.worker = d.worker AND c.parent = d.path
    WHERE is_dir AND parent IS NOT NULL
),
after_second AS (SELECT * FROM after_first EXCEPT SELECT * FROM second),
third AS (
    SELECT * FROM after_second d
    ANTI JOIN after_second c ON c.worker = d.worker AND c.parent = d.path
    WHERE is_dir
)
SELECT worker, path, is_dir, size_bytes, pass_no FROM (
    SELECT *, 1 AS pass_no FROM entries WHERE expired
    UNION ALL SELECT *, 2 FROM second
    UNION ALL SELECT *, 3 FROM third
)
"""

EXPIRED_FILES = f"{LOG_CLEANUP} WHERE pass_no = 1"

EMPTY_DIRECTORIES = f"{LOG_CLEANUP} WHERE pass_no > 1"

EMPTY_DIRECTORIES_UNTIL_STABLE = f"""
WITH RECURSIVE {_LOG_ENTRIES_CTE},
below AS (
    SELECT worker, path AS top, path, is_dir, 1 AS height FROM entries WHERE is_dir
    UNION ALL
    SELECT b.worker, top, c.path, c.is_dir, height + 1
    FROM below b JOIN entries c ON c.worker = b.worker AND c.parent = b.path WHERE NOT c.expired
)
SELECT worker, top AS path, max(height) AS round_no FROM below
GROUP BY worker, top HAVING bool_and(is_dir)
"""

LOG_USAGE_BY_DIRECTORY = f"""
WITH {_LOG_ENTRIES_CTE}
SELECT d.worker, d.path, CAST(len(string_split(d.path, '/')) AS INT) AS depth,
       count(f.path) AS files, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (f.expired) AS expired_files,
       CAST(coalesce(sum(f.size_bytes) FILTER (f.expired), 0) AS BIGINT) AS expired_bytes,
       max(f.mtime) AS newest_mtime
FROM entries d LEFT JOIN entries f
  ON f.worker = d.worker AND split_part(f.path, '/', 1) = split_part(d.path, '/', 1)
 AND NOT f.is_dir AND starts_with(f.path, d.path || '/')
WHERE d.is_dir GROUP BY d.worker, d.path
"""

ORPHAN_RUN_LOGS = """
WITH logs AS (
    SELECT *, split_part(path, '/', 1) AS job_id, split_part(path, '/', 2) AS run_id FROM log_files
    WHERE NOT is_dir AND len(string_split(path, '/')) = 4
)
SELECT job_id, run_id, count(*) AS files, count(DISTINCT worker) AS workers,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes, max(mtime) AS newest_mtime,
       job_id IN (SELECT job_id FROM job_defs) AS job_known
FROM logs ANTI JOIN job_runs USING (job_id, run_id) GROUP BY job_id, run_id
"""
