"""DuckDB reference queries for alerting. Messages are omitted, as their wording may vary."""

from fleetwright.plans.availability.sql import OUTAGE_ALERTS
from fleetwright.plans.hosts.sql import (
    DEGRADED_CLUSTERS,
    DISK_USAGE_MONITOR,
    MEMORY_ALERTS,
)
from fleetwright.plans.sessions.sql import SESSION_MONITOR

FLEET_ALERT_TABLE = f"""
SELECT * FROM ({OUTAGE_ALERTS})
UNION ALL SELECT * FROM ({MEMORY_ALERTS})
UNION ALL SELECT 'cluster', cluster_name, captured_at, member_count, false
          FROM ({DEGRADED_CLUSTERS})
"""

ALERT_MESSAGES = f"SELECT kind, subject, alert_ts FROM ({FLEET_ALERT_TABLE})"

ALL_ALERTS = f"""
{ALERT_MESSAGES}
UNION SELECT 'session', server, snapshot_ts FROM ({SESSION_MONITOR})
UNION SELECT 'disk', conn_id, captured_at FROM ({DISK_USAGE_MONITOR})
"""
