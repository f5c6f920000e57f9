"""DuckDB reference queries for availability. Messages are omitted, as their wording may vary."""

from fleetwright.plans.sessions.sql import SESSIONS_CTE

PROBES = "probes AS (SELECT DISTINCT *, errno IS NOT NULL AS failed FROM db_probes)"

CLASSIFY_PROBES = f"""
WITH {PROBES}
SELECT server, probe_ts, errno,
       CASE WHEN NOT failed THEN 'Connected'
            WHEN errno = 1045 THEN 'Something is wrong with your user name or password'
            WHEN errno = 1049 THEN 'Database does not exist'
            ELSE coalesce(error_text, 'Unknown error') END AS status,
       'Y' AS valid, address, probe_ts + INTERVAL 7 HOUR AS local_ts,
       failed AND (server NOT LIKE 'standby-%' OR minute(local_ts) = 0) AS alert,
       failed AND server NOT LIKE 'standby-%' AS mention
FROM probes
"""

DATABASE_STATUS_MONITOR = f"SELECT * EXCLUDE (errno) FROM ({CLASSIFY_PROBES})"

STATUS_HISTORY_APPEND = (
    f"SELECT server, probe_ts, status, valid FROM ({CLASSIFY_PROBES})"
)

OUTAGE_ALERTS = f"""
SELECT 'outage' AS kind, server AS subject, probe_ts AS alert_ts, CAST(errno AS DOUBLE) AS measure,
       mention
FROM ({CLASSIFY_PROBES}) WHERE alert
"""

LOCAL_TIME_COLUMNS = f"""
SELECT server, probe_ts, strftime(local_ts, '%Y-%m-%d, %H:%M:%S') AS local_text,
       CAST(local_ts AS DATE) AS local_date, CAST(minute(local_ts) AS INT) AS local_minute
FROM ({CLASSIFY_PROBES})
"""

OUTAGE_EPISODES = f"""
WITH {PROBES},
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS successes,
           lead(probe_ts) OVER history AS next_ts
    FROM probes WINDOW history AS (PARTITION BY server ORDER BY probe_ts)
)
SELECT server, min(probe_ts) AS started_at, max(probe_ts) AS last_failed_at,
       count(*) AS failed_probes, first(errno ORDER BY probe_ts) AS first_errno,
       last(next_ts ORDER BY probe_ts) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS duration_s
FROM numbered WHERE failed GROUP BY server, successes
"""

AVAILABILITY_DAILY = f"""
WITH {PROBES},
dated AS (SELECT *, CAST(probe_ts + INTERVAL 7 HOUR AS DATE) AS local_date FROM probes)
SELECT server, local_date, count(*) AS probes, count(errno) AS failures,
       avg(CAST(NOT failed AS INT)) AS availability,
       (
           SELECT avg(CAST(NOT w.failed AS INT)) FROM dated w
           WHERE w.server = d.server AND d.local_date - w.local_date BETWEEN 0 AND 6
       ) AS availability_7d
FROM dated d GROUP BY server, local_date
"""

PROBE_GAPS = f"""
WITH {PROBES},
pairs AS (
    SELECT *, lead(probe_ts) OVER (PARTITION BY server ORDER BY probe_ts) AS next_ts FROM probes
)
SELECT server, probe_ts AS gap_start, coalesce(next_ts, TIMESTAMP '2023-08-20') AS gap_end,
       len(range(time_bucket(INTERVAL 5 MINUTE, probe_ts) + INTERVAL 5 MINUTE, gap_end,
                 INTERVAL 5 MINUTE)) AS missed_polls,
       next_ts IS NULL AS still_open, failed AS was_down
FROM pairs WHERE missed_polls > 0
"""

OUTAGE_SESSION_CONTEXT = f"""
WITH {SESSIONS_CTE},
starts AS (
    SELECT server, started_at, first_errno AS errno,
           (
               SELECT max(snapshot_ts) FROM sessions s
               WHERE s.server = o.server AND snapshot_ts < started_at
                 AND snapshot_ts >= started_at - INTERVAL 30 MINUTE
           ) AS snapshot_ts
    FROM ({OUTAGE_EPISODES}) o
),
sizes AS (
    SELECT server, snapshot_ts, count(*) AS sessions, count(*) FILTER (active) AS active_sessions
    FROM sessions GROUP BY ALL
),
busiest AS (
    SELECT server, snapshot_ts, first(user_name ORDER BY held DESC, user_name) AS top_user
    FROM (
        SELECT server, snapshot_ts, user_name, count(*) AS held FROM sessions
        WHERE active AND user_name <> '' GROUP BY ALL
    ) GROUP BY server, snapshot_ts
)
SELECT * FROM starts
LEFT JOIN sizes USING (server, snapshot_ts) LEFT JOIN busiest USING (server, snapshot_ts)
"""
