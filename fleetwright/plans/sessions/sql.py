"""DuckDB SQL equivalents of the session queries."""

SESSIONS_CTE = """
sessions AS (
    SELECT DISTINCT *,
           coalesce(command, '') NOT IN ('Sleep', 'Daemon') AND coalesce(state, '') <> 'User sleep'
               AS active,
           active AND coalesce(time_s, 0) > 1800
               AND coalesce(command, '') NOT IN ('Binlog Dump', 'Killed') AS long
    FROM db_sessions
)"""

_DURATION_EXPR = """
    CASE WHEN abs(floor(time_s / 86400)) = 1 THEN floor(time_s / 86400)::BIGINT || ' day, '
         WHEN floor(time_s / 86400) <> 0 THEN floor(time_s / 86400)::BIGINT || ' days, '
         ELSE '' END
    || strftime(TIMESTAMP '2000-01-01' + to_seconds(time_s % 86400), '%-H:%M:%S')
"""

ACTIVE_SESSIONS = (
    f"WITH {SESSIONS_CTE} SELECT * EXCLUDE (active, long) FROM sessions WHERE active"
)

LONG_RUNNING_SESSIONS = (
    f"WITH {SESSIONS_CTE} SELECT * EXCLUDE (active, long) FROM sessions WHERE long"
)

BUSY_USERS = f"""
WITH {SESSIONS_CTE}
SELECT server, snapshot_ts, user_name, count(*) AS active_sessions FROM sessions
WHERE active AND user_name <> '' AND command <> '' GROUP BY ALL HAVING count(*) >= 50
"""

FORMAT_DURATIONS = f"""
SELECT DISTINCT server, snapshot_ts, id, time_s, {_DURATION_EXPR} AS duration FROM db_sessions
"""

SESSION_MONITOR = f"""
SELECT server, snapshot_ts, 'busy_user' AS kind, user_name AS subject, active_sessions AS measure
FROM ({BUSY_USERS})
UNION ALL
SELECT server, snapshot_ts, 'long_query', CAST(id AS VARCHAR), time_s FROM ({LONG_RUNNING_SESSIONS})
"""

SESSION_CSV_ROUND_TRIP = """
SELECT id, nullif(user_name, '') AS user_name, nullif(host, '') AS host, nullif(db, '') AS db,
       nullif(command, '') AS command, time_s, nullif(state, '') AS state, query_id, progress,
       nullif(server, '') AS server, snapshot_ts
FROM db_sessions
"""

LONG_QUERY_SUMMARY = CSV_WRITE = f"""
SELECT server, snapshot_ts, id, coalesce(nullif(user_name, ''), '-') AS user_name,
       coalesce(nullif(host, ''), '-') AS host, coalesce(nullif(db, ''), '-') AS db,
       coalesce(nullif(command, ''), '-') AS command,
       left(coalesce(nullif(state, ''), '-'), 12) AS state,
       coalesce(CAST(query_id AS VARCHAR), '-') AS query_id, time_s, {_DURATION_EXPR} AS duration
FROM ({LONG_RUNNING_SESSIONS})
"""

LONG_QUERY_DIGEST = f"""
SELECT server, snapshot_ts, count(*) AS queries,
       string_agg(
           concat_ws(chr(10), id, 'Server: ' || coalesce(nullif(server, ''), '-'),
                     'User: ' || user_name, 'Host: ' || host, 'DB: ' || db, 'Command: ' || command,
                     'State: ' || state, 'Query ID: ' || query_id, 'Time: ' || duration, '', ''),
           '' ORDER BY id
       ) AS digest
FROM ({LONG_QUERY_SUMMARY}) GROUP BY server, snapshot_ts
"""

LONG_QUERY_LIFETIMES = f"""
SELECT server, id, query_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(*) AS snapshots, max(time_s) AS max_time_s,
       last(user_name ORDER BY snapshot_ts) AS user_name,
       last(state ORDER BY snapshot_ts) AS last_state,
       EXISTS (
           SELECT 1 FROM db_sessions k
           WHERE k.command = 'Killed' AND k.server = q.server AND k.id = q.id
             AND k.query_id IS NOT DISTINCT FROM q.query_id
       ) AS killed
FROM ({LONG_RUNNING_SESSIONS}) q GROUP BY server, id, query_id
"""

BUSY_USERS_WITH_IDLE = f"""
WITH {SESSIONS_CTE}
SELECT server, snapshot_ts, user_name, count(*) AS connections FROM sessions
WHERE user_name <> '' AND command <> '' GROUP BY ALL HAVING count(*) >= 50
"""

TIME_BY_USER_COMMAND = f"""
WITH {SESSIONS_CTE}
SELECT server, snapshot_ts, user_name, command, CAST(sum(time_s) AS BIGINT) AS total_time_s,
       user_name || ' - ' || command AS label
FROM sessions WHERE time_s > 6000 AND user_name <> '' AND command NOT IN ('', 'Sleep', 'Daemon')
GROUP BY ALL
"""

_SNAPSHOTS_CTES = f"""
{SESSIONS_CTE},
snapshots AS (
    SELECT server, snapshot_ts, count(*) AS sessions, count(*) FILTER (active) AS active_sessions,
           list(nullif(user_name, '')) AS users
    FROM sessions GROUP BY ALL
)"""

SESSION_LOAD_HOURLY = f"""
WITH {_SNAPSHOTS_CTES}
SELECT server, date_trunc('hour', snapshot_ts) AS hour_start, count(*) AS snapshots,
       max(sessions) AS peak_sessions, max(active_sessions) AS peak_active,
       first(snapshot_ts ORDER BY active_sessions DESC, snapshot_ts) AS peak_at,
       avg(active_sessions) AS mean_active, len(list_distinct(flatten(list(users)))) AS users
FROM snapshots GROUP BY server, hour_start
"""

SESSION_LOAD_ANOMALIES = f"""
WITH {_SNAPSHOTS_CTES},
centred AS (
    SELECT server, snapshot_ts, active_sessions,
           median(active_sessions) OVER (PARTITION BY server) AS baseline
    FROM snapshots
),
scaled AS (
    SELECT *, greatest(median(abs(active_sessions - baseline)) OVER (PARTITION BY server), 1)
               AS spread
    FROM centred
)
SELECT *, (active_sessions - baseline) / spread AS score, score > 5 AS anomalous FROM scaled
"""

HEAVY_CLIENT_HOSTS = """
SELECT client, count(*) AS sessions, CAST(sum(count(*)) OVER () AS BIGINT) AS total_sessions
FROM (SELECT regexp_replace(host, ':[0-9]+$', '') AS client FROM db_sessions)
WHERE client <> '' GROUP BY client QUALIFY sessions * 100 >= total_sessions
"""
