"""DuckDB SQL equivalents of the host queries. Alert messages are omitted as they are free text."""

_LINES_CTE = r"""
lines AS (
    SELECT DISTINCT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS t FROM collector_lines
)"""

_READINGS_CTE = f"""
{_LINES_CTE},
readings AS (
    SELECT conn_id, captured_at, line_no, address, t, t[1] AS device,
           array_to_string(t[6:], ' ') AS mount, TRY_CAST(rtrim(t[5], '%') AS INT) AS use_pct,
           conn_id LIKE 'ssh-vault-%' AS vault,
           mount = '/' OR (mount = '/backup' AND vault)
               OR (mount = '/scratch' AND conn_id LIKE 'ssh-report-%') AS watched,
           CASE WHEN vault THEN 90 ELSE 80 END AS threshold
    FROM lines WHERE kind = 'df' AND len(t) >= 6 AND regexp_full_match(t[5], '[0-9]{{1,3}}%')
)"""

_HOST_LABEL = "concat_ws(' - ', upper(conn_id[5:20]), address) AS host_label"


def _parse_bytes_sql(token: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({token}, '[0-9]+(\.[0-9]+)?[KMGTP]?')
         THEN CAST(rtrim({token}, 'KMGTP') AS DOUBLE) * 1024 ** instr('KMGTP', {token}[-1]) END
    """


PARSE_DISK_USAGE = f"""
WITH {_READINGS_CTE} SELECT conn_id, captured_at, line_no, device, mount, use_pct FROM readings
"""

WATCHED_MOUNTS = f"{PARSE_DISK_USAGE} WHERE watched"

HOST_LABELS = f"""
SELECT DISTINCT conn_id, address, {_HOST_LABEL} FROM collector_lines WHERE kind = 'df'
"""

DISK_READINGS = f"""
WITH {_READINGS_CTE}
SELECT conn_id, captured_at, line_no, device, mount, use_pct, {_parse_bytes_sql("t[2]")} AS size_bytes,
       {_parse_bytes_sql("t[3]")} AS used_bytes, {_parse_bytes_sql("t[4]")} AS avail_bytes
FROM readings
"""

DISK_THRESHOLD_ALERTS = f"""
WITH {_READINGS_CTE}
SELECT conn_id, captured_at, line_no, address, device, mount, use_pct, threshold
FROM readings WHERE watched AND use_pct >= threshold
"""

DISK_USAGE_MONITOR = f"""
SELECT * EXCLUDE (address), {_HOST_LABEL},
       list(mount) OVER (PARTITION BY conn_id, captured_at ORDER BY line_no) AS breaches
FROM ({DISK_THRESHOLD_ALERTS})
"""

DISK_ALERT_RUNNING_TEXT = f"""
SELECT conn_id, captured_at, line_no, breaches FROM ({DISK_USAGE_MONITOR})
"""

DISK_MONITOR_ENCODED = r"""
WITH decoded AS (
    SELECT DISTINCT conn_id, captured_at, line_no,
           CASE WHEN regexp_full_match(
                    line, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN regexp_extract_all(try(decode(from_base64(line))), '[^ \t\n\v\f\r]+')
           END AS t
    FROM collector_lines WHERE kind = 'df_base64'
),
judged AS (SELECT *, regexp_full_match(t[5], '[0-9]{1,3}%') AS readable FROM decoded)
SELECT conn_id, captured_at, line_no, CASE WHEN readable THEN t[1] END AS device,
       CASE WHEN readable THEN CAST(rtrim(t[5], '%') AS INT) END AS use_pct,
       (use_pct > 70) IS TRUE AS alert
FROM judged
"""

DISK_RULE_COMPARISON = f"""
WITH {_READINGS_CTE},
older AS (
    SELECT * FROM readings
    WHERE CASE WHEN vault THEN mount = '/backup' ELSE device = '/dev/sda1' END
),
verdicts AS (
    SELECT 1 AS rule_no, use_pct > 70 AS fired, * FROM readings WHERE device = '/dev/sda1'
    UNION ALL SELECT 2, use_pct > 70, * FROM older
    UNION ALL SELECT 3, use_pct > CASE WHEN vault THEN 90 ELSE 85 END, * FROM older
    UNION ALL SELECT 4, use_pct >= threshold, * FROM readings WHERE watched
)
SELECT rule_no, conn_id, count(*) AS readings, count(*) FILTER (fired) AS alerts,
       min(captured_at) FILTER (fired) AS first_alert_at
FROM verdicts GROUP BY ALL
"""

DISK_ALERT_EPISODES = f"""
WITH {_READINGS_CTE},
points AS (
    SELECT conn_id, mount, captured_at, max(use_pct) AS pct, pct >= max(threshold) AS breached
    FROM readings WHERE watched GROUP BY conn_id, mount, captured_at
),
numbered AS (
    SELECT *, count(*) FILTER (NOT breached) OVER history AS clear_readings,
           lead(captured_at) OVER history AS next_at
    FROM points WINDOW history AS (PARTITION BY conn_id, mount ORDER BY captured_at)
)
SELECT conn_id, mount, min(captured_at) AS started_at, max(captured_at) AS last_seen_at,
       count(*) AS readings, max(pct) AS peak_pct, last(next_at ORDER BY captured_at) AS cleared_at
FROM numbered WHERE breached GROUP BY conn_id, mount, clear_readings
"""

DISK_FILL_FORECAST = f"""
WITH {_READINGS_CTE},
points AS (
    SELECT conn_id, mount, epoch(captured_at - TIMESTAMP '2023-08-20') / 86400 AS day,
           max(use_pct) AS pct
    FROM readings GROUP BY conn_id, mount, captured_at
),
falls AS (
    SELECT *, lag(pct) OVER (PARTITION BY conn_id, mount ORDER BY day) - pct AS fall FROM points
),
kept AS (
    SELECT * FROM falls
    QUALIFY (day < max(day) FILTER (fall >= 10) OVER (PARTITION BY conn_id, mount)) IS NOT TRUE
)
SELECT conn_id, mount, count(*) AS points,
       CASE WHEN abs(regr_slope(pct, day)) < 1e-6 THEN 0 ELSE regr_slope(pct, day) END
           AS slope_per_day,
       regr_intercept(pct, day) AS level_now,
       CASE WHEN slope_per_day < 0.01 THEN NULL WHEN level_now > 99.999 THEN 0
            ELSE (100 - level_now) / slope_per_day END AS days_to_full
FROM kept GROUP BY conn_id, mount HAVING count(*) >= 3
"""

PARSE_PROCESS_TABLE = rf"""
WITH {_LINES_CTE}
SELECT conn_id, captured_at, line_no, TRY_CAST(t[2] AS BIGINT) AS pid, t[3] AS user_name,
       array_to_string(t[5:-3], ' ') AS command, TRY_CAST(t[-2] AS DOUBLE) AS mem_pct,
       TRY_CAST(t[-1] AS DOUBLE) AS cpu_pct
FROM lines
WHERE kind = 'ps' AND len(t) >= 7 AND regexp_full_match(t[2], '[0-9]{{1,18}}')
  AND regexp_full_match(t[-2], '[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(t[-1], '[0-9]+(\.[0-9]+)?')
"""

TOP_MEMORY_PROCESSES = f"""
SELECT conn_id, captured_at,
       CAST(row_number() OVER (
           PARTITION BY conn_id, captured_at ORDER BY mem_pct DESC, pid, line_no
       ) AS INT) AS place,
       pid, user_name, command, mem_pct, cpu_pct
FROM ({PARSE_PROCESS_TABLE}) QUALIFY place <= 3
"""

MEMORY_MONITOR = f"""
SELECT conn_id, captured_at, place, captured_at + INTERVAL 7 HOUR AS local_ts, pid, user_name,
       command, mem_pct, cpu_pct
FROM ({TOP_MEMORY_PROCESSES})
WHERE CAST(local_ts AS TIME) BETWEEN TIME '04:45:00' AND TIME '05:15:00'
QUALIFY max(mem_pct) OVER (PARTITION BY conn_id, captured_at) >= 60
"""

MEMORY_ALERTS = f"""
SELECT 'memory' AS kind, conn_id AS subject, captured_at AS alert_ts, mem_pct AS measure,
       false AS mention
FROM ({MEMORY_MONITOR}) WHERE place = 1
"""

PARSE_CLUSTER_MEMBERS = """
SELECT cluster_name, captured_at, CAST(len(members) AS INT) AS member_count, members
FROM (
    SELECT DISTINCT conn_id AS cluster_name, captured_at,
           string_split(replace(string_split(line, chr(9))[2], chr(10), ''), ',') AS members
    FROM collector_lines WHERE kind = 'cluster' AND line_no = 2
) WHERE members IS NOT NULL
"""

CLUSTER_MONITOR = DEGRADED_CLUSTERS = f"{PARSE_CLUSTER_MEMBERS} AND member_count < 3"

CLUSTER_MEMBER_CHANGES = f"""
WITH pairs AS (
    SELECT *, lag(members) OVER (PARTITION BY cluster_name ORDER BY captured_at) AS earlier
    FROM ({PARSE_CLUSTER_MEMBERS})
)
SELECT DISTINCT cluster_name, captured_at, member,
       CASE WHEN list_contains(members, member) THEN 'joined' ELSE 'left' END AS change,
       CAST(len(list_distinct(list_filter(members, lambda m: m <> ''))) AS INT) AS members_after
FROM (SELECT *, unnest(members || earlier) AS member FROM pairs WHERE earlier IS NOT NULL)
WHERE member <> '' AND list_contains(members, member) <> list_contains(earlier, member)
"""

PARSE_FILE_LISTING = f"""
WITH {_LINES_CTE}
SELECT conn_id, captured_at, line_no, kind, t[9] AS name, t[5] AS size,
       CASE WHEN regexp_full_match(t[8], '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN epoch(captured_at + INTERVAL 7 HOUR
                       - (CAST(captured_at AS DATE) + CAST(t[8] || ':00' AS TIME))) / 60
       END AS age_minutes
FROM lines WHERE kind IN ('ls_source', 'ls_dest') AND len(t) >= 9
"""

BACKUP_RECONCILE = f"""
WITH entries AS ({PARSE_FILE_LISTING})
SELECT conn_id, captured_at, line_no, name, age_minutes,
       EXISTS (
           SELECT 1 FROM entries d
           WHERE d.kind = 'ls_dest' AND d.conn_id = s.conn_id AND d.captured_at = s.captured_at
             AND d.name = s.name AND d.size = s.size
       ) AS stored
FROM entries s WHERE kind = 'ls_source' AND contains(name, strftime(captured_at, '%Y-%m-%d'))
"""

BACKUP_OFFLOAD = f"""
WITH checks AS (
    SELECT conn_id, captured_at, count(DISTINCT line_no) FILTER (kind = 'ps_archiver') AS processes
    FROM collector_lines GROUP BY ALL HAVING bool_or(kind = 'ls_source')
),
archives AS (
    SELECT * FROM ({BACKUP_RECONCILE})
    QUALIFY line_no = min(line_no) OVER (PARTITION BY conn_id, captured_at)
)
SELECT conn_id, captured_at, name AS archive, age_minutes,
       CASE WHEN name IS NULL THEN 'no_archive' WHEN processes <> 2 THEN 'busy'
            WHEN (age_minutes > 10) IS NOT TRUE THEN 'too_fresh'
            WHEN stored THEN 'delete_source' ELSE 'copy_failed' END AS action,
       CASE WHEN action = 'delete_source' THEN strftime(captured_at, 'base/%Y-%m-%d') END
           AS base_dir
FROM checks LEFT JOIN archives USING (conn_id, captured_at)
"""

BACKUPS_READY = f"""
SELECT conn_id, captured_at, archive, age_minutes FROM ({BACKUP_OFFLOAD})
WHERE action IN ('delete_source', 'copy_failed')
"""

BACKUP_COVERAGE = f"""
WITH days AS (
    SELECT conn_id, CAST(captured_at AS DATE) AS backup_date,
           CASE bool_or(stored) WHEN true THEN 'stored' WHEN false THEN 'not_copied'
                ELSE 'no_archive' END AS status,
           min(captured_at) FILTER (stored) AS stored_at
    FROM collector_lines LEFT JOIN ({BACKUP_RECONCILE}) USING (conn_id, captured_at)
    WHERE kind = 'ls_source' GROUP BY conn_id, backup_date
)
SELECT *, (
           SELECT CAST(min(d.backup_date - s.backup_date) AS INT) FROM days s
           WHERE s.conn_id = d.conn_id AND s.status = 'stored' AND s.backup_date <= d.backup_date
       ) AS days_since_stored
FROM days d
"""

COLLECTOR_GAPS = """
WITH pairs AS (
    SELECT *, lead(captured_at) OVER (PARTITION BY conn_id, kind ORDER BY captured_at) AS next_at
    FROM (SELECT DISTINCT conn_id, kind, captured_at FROM collector_lines)
)
SELECT conn_id, kind, captured_at AS gap_start,
       coalesce(next_at, TIMESTAMP '2023-08-20') AS gap_end,
       len([
           due FOR due IN range(time_bucket(INTERVAL 5 MINUTE, captured_at) + INTERVAL 5 MINUTE,
                                gap_end, INTERVAL 5 MINUTE)
           IF kind IN ('ps', 'cluster', 'feed')
           OR kind IN ('df', 'df_base64') AND minute(due) = 0
           OR kind IN ('ls_source', 'ls_dest', 'ps_archiver') AND minute(due) = 0
              AND hour(due) BETWEEN 4 AND 7
       ]) AS missed_polls,
       next_at IS NULL AS still_open
FROM pairs WHERE missed_polls > 0
"""
