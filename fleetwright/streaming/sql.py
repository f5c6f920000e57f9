"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from fleetwright.plans.availability.sql import PROBES
from fleetwright.plans.hosts.sql import DISK_THRESHOLD_ALERTS
from fleetwright.plans.movement.sql import ACCESS_LOG_AFTER_CSV
from fleetwright.plans.scheduler.sql import SIGNALS_CTES
from fleetwright.plans.sessions.sql import BUSY_USERS, LONG_RUNNING_SESSIONS

STREAM_MIRROR = """
SELECT * FROM (
    SELECT *, 'ledger' AS origin FROM ledger UNION ALL SELECT *, 'ledger_mirror' FROM ledger_mirror
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_modified DESC NULLS LAST, origin) = 1
"""

STREAM_INTERVAL_EXPORT = f"""
SELECT date_trunc('hour', date_created) AS slice_start, {ACCESS_LOG_AFTER_CSV}
FROM access_log WHERE date_created IS NOT NULL
"""

STREAM_LEDGER_PAYMENT_JOIN = """
SELECT l.id, subscriber_id, trn_no, trn_date, payment_id, p.id IS NOT NULL AS matched, payment_date
FROM ledger l LEFT JOIN payments p ON p.id = l.payment_id
"""

STREAM_SESSION_ALERTS = BUSY_USERS

STREAM_LONG_QUERY_ALERTS = f"""
SELECT server, id, query_id, snapshot_ts AS first_seen, time_s, user_name
FROM ({LONG_RUNNING_SESSIONS})
QUALIFY snapshot_ts = min(snapshot_ts) OVER (PARTITION BY server, id, query_id)
"""

STREAM_SERVER_STATUS = f"""
WITH {PROBES},
judged AS (
    SELECT *, max(probe_ts) FILTER (NOT failed) OVER (PARTITION BY server) AS last_success_ts
    FROM probes
)
SELECT server, count(*) AS probes, count(errno) AS failures, max(probe_ts) AS last_probe_ts,
       last(errno ORDER BY probe_ts) AS last_errno, last_success_ts,
       min(probe_ts) FILTER ((probe_ts <= last_success_ts) IS NOT TRUE) AS down_since
FROM judged GROUP BY server, last_success_ts
"""

STREAM_UNSTABLE_SERVERS = f"""
WITH {PROBES}
SELECT server, time_bucket(INTERVAL 15 MINUTE, probe_ts) - to_minutes(back) AS window_start,
       count(*) AS probes, count(errno) AS failures,
       CAST(count(DISTINCT errno) AS INT) AS error_kinds
FROM probes, unnest([0, 15, 30, 45]) offsets(back)
GROUP BY server, window_start HAVING failures >= 3
"""

STREAM_DISK_ALERTS = f"""
SELECT conn_id, mount, CAST(captured_at + INTERVAL 7 HOUR AS DATE) AS local_date,
       count(*) AS breaches, min(captured_at) AS first_at, max(captured_at) AS last_at,
       max(use_pct) AS peak_pct
FROM ({DISK_THRESHOLD_ALERTS}) GROUP BY ALL
"""

STREAM_FEEDS_COMPLETE = f"""
WITH {SIGNALS_CTES}
SELECT job_id, hour_start, signals, max(first_at) AS complete_at
FROM (
    SELECT job_id, date_trunc('hour', raised_at) AS hour_start, signals, signal,
           min(raised_at) AS first_at
    FROM heard GROUP BY ALL
) GROUP BY job_id, hour_start, signals HAVING count(*) = signals
"""
