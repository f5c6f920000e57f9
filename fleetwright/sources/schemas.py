"""Explicit schemas for the landing tables.

Ledger, payment, access, usage and high-water mark timestamps are in local time; all others are UTC.
"""

_DATASET_REFS_TYPE = "array<struct<platform string, name string, env string, platform_instance string, urn string>>"

LEDGER = """
    id bigint, payment_method string, subscriber_id bigint, balance_type string,
    invoice_number string, trn_code string, trn_no string, trn_date timestamp_ntz,
    amount decimal(18,2), debit_credit string, end_balance decimal(18,2), description string,
    date_created timestamp_ntz, created_by string, date_modified timestamp_ntz, modified_by string,
    site_id bigint, remarks string, currency string, ref_number string, payment_gateway string,
    payment_id bigint, voucher_id bigint
"""

PAYMENTS = "id bigint, payment_date timestamp_ntz"

ACCESS_LOG = """
    id bigint, user_id bigint, ip_address string, user_agent string, browser_type string,
    browser_version string, os_type string, os_version string, app_type string, remarks string,
    date_created timestamp_ntz, created_by string, subscriber_id bigint, url string,
    sapi_name string, emp_id string, accessed_from string
"""

SYNC_STATE = """
    id bigint, database_name string, table_name string, enabled boolean, key_mark bigint,
    change_column string, time_mark timestamp_ntz, column_list string, last_sync_at timestamp_ntz
"""

DB_SESSIONS = """
    id bigint, user_name string, host string, db string, command string, time_s bigint,
    state string, query_id bigint, progress double, server string, snapshot_ts timestamp_ntz
"""

DB_PROBES = "server string, probe_ts timestamp_ntz, address string, errno int, error_text string"

COLLECTOR_LINES = """
    conn_id string, address string, kind string, captured_at timestamp_ntz, line_no int,
    line string
"""

JOB_DEFS = f"""
    job_id string, period_minutes int, last_seen timestamp_ntz, tags array<string>,
    inlets {_DATASET_REFS_TYPE}, outlets {_DATASET_REFS_TYPE}, emits array<string>, waits_for array<string>
"""

JOB_RUNS = """
    id bigint, job_id string, run_id string, execution_date timestamp_ntz,
    external_trigger boolean, state string, start_date timestamp_ntz, end_date timestamp_ntz,
    tasks array<struct<task_id string, state string, start_date timestamp_ntz, tries int>>
"""

LOG_FILES = (
    "path string, worker string, is_dir boolean, size_bytes bigint, mtime timestamp_ntz"
)

CATALOG_COLUMNS = """
    table_schema string, table_name string, column_name string, ordinal_position bigint,
    data_type string, is_nullable string, column_key string, harvested_on date
"""

USAGE_LOG = "usage_id bigint, started_at timestamp_ntz, stopped_at timestamp_ntz"

SERVER_TOPOLOGY = "server string, listed_on date, host string, cluster_name string"

TABLE_SCHEMAS = {
    "ledger": LEDGER,
    "ledger_mirror": LEDGER,
    "payments": PAYMENTS,
    "access_log": ACCESS_LOG,
    "sync_state": SYNC_STATE,
    "db_sessions": DB_SESSIONS,
    "db_probes": DB_PROBES,
    "collector_lines": COLLECTOR_LINES,
    "job_defs": JOB_DEFS,
    "job_runs": JOB_RUNS,
    "log_files": LOG_FILES,
    "catalog_columns": CATALOG_COLUMNS,
    "usage_log": USAGE_LOG,
    "usage_log_mirror": USAGE_LOG,
    "server_topology": SERVER_TOPOLOGY,
}

# The column that holds the poll timestamp in each polled table.
POLL_TIME_COLUMNS = {
    "db_sessions": "snapshot_ts",
    "db_probes": "probe_ts",
    "collector_lines": "captured_at",
}
