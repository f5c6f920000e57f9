"""DuckDB SQL equivalents of the mirroring queries."""

_LEDGER_COLUMNS = """
    id payment_method subscriber_id balance_type invoice_number trn_code trn_no trn_date amount
    debit_credit end_balance description date_created created_by date_modified modified_by site_id
    remarks currency ref_number payment_gateway payment_id voucher_id
""".split()

_ACTIVE_SYNCS_CTE = """
running AS (
    SELECT *, regexp_replace(table_name, '_v2$', '') AS source_table FROM sync_state
    WHERE enabled AND source_table IN ('ledger', 'payments', 'access_log')
),
candidates AS (
    SELECT r.id AS state_id, l.id AS row_id,
           CASE r.change_column WHEN 'trn_date' THEN trn_date WHEN 'date_created' THEN date_created
                WHEN 'date_modified' THEN date_modified END AS changed_at
    FROM running r JOIN ledger l ON r.source_table = 'ledger'
    UNION
    SELECT r.id, p.id, CASE r.change_column WHEN 'payment_date' THEN payment_date END
    FROM running r JOIN payments p ON r.source_table = 'payments'
    UNION
    SELECT r.id, a.id, CASE r.change_column WHEN 'date_created' THEN date_created END
    FROM running r JOIN access_log a ON r.source_table = 'access_log'
),
delta AS (
    SELECT * FROM (
        SELECT state_id, row_id, source_table, changed_at,
               CASE WHEN key_mark IS NULL AND time_mark IS NULL THEN 'full'
                    WHEN row_id > key_mark THEN 'new_key'
                    WHEN changed_at > coalesce(time_mark, TIMESTAMP '2000-01-01') THEN 'changed'
               END AS reason
        FROM candidates JOIN running ON state_id = id
    ) WHERE reason IS NOT NULL
)"""

_LEDGER_WATERMARKS_CTE = """
marks AS (
    SELECT min(id) AS state_id, first(key_mark ORDER BY id) AS key_mark,
           first(time_mark ORDER BY id) AS time_mark
    FROM sync_state WHERE enabled AND table_name = 'ledger'
)"""

_ACTIONS_CTE = """
same AS (SELECT id FROM (SELECT * FROM ledger INTERSECT SELECT * FROM ledger_mirror)),
actions AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM same) THEN 'keep'
                    WHEN id NOT IN (SELECT id FROM ledger_mirror) THEN 'insert'
                    WHEN id NOT IN (SELECT id FROM ledger) THEN 'delete'
                    ELSE 'update' END AS action
    FROM (SELECT id FROM ledger UNION SELECT id FROM ledger_mirror)
)"""

MIRROR_SYNC = f"""
WITH {_ACTIVE_SYNCS_CTE}, {_LEDGER_WATERMARKS_CTE},
copied AS (SELECT row_id FROM delta JOIN marks USING (state_id))
SELECT * FROM ledger WHERE id IN (SELECT row_id FROM copied)
UNION ALL
SELECT * FROM ledger_mirror WHERE id NOT IN (SELECT row_id FROM copied)
"""

MIRROR_SYNC_ALL_TABLES = f"""
WITH {_ACTIVE_SYNCS_CTE},
targets AS (
    SELECT state_id, row_id FROM delta
    UNION SELECT r.id, m.id FROM running r JOIN ledger_mirror m ON r.table_name = 'ledger'
)
SELECT s.id, s.id IN (SELECT id FROM running) AS synced,
       coalesce((SELECT max(row_id) FROM delta WHERE state_id = s.id), s.key_mark) AS key_mark,
       coalesce((SELECT max(changed_at) FROM delta WHERE state_id = s.id), s.time_mark)
           AS time_mark,
       CASE WHEN r.id IS NULL THEN s.last_sync_at ELSE TIMESTAMP '2023-08-20' END AS last_sync_at,
       CASE WHEN r.id IS NOT NULL THEN (SELECT count(*) FROM delta WHERE state_id = s.id) END
           AS delta_rows,
       CASE WHEN r.id IS NOT NULL THEN (SELECT count(*) FROM targets WHERE state_id = s.id) END
           AS target_rows
FROM sync_state s LEFT JOIN running r ON r.id = s.id
"""

MIRROR_CATCH_UP = f"""
WITH RECURSIVE {_LEDGER_WATERMARKS_CTE},
batches AS (
    SELECT 0 AS round_no, (SELECT greatest((count(*) + 24) // 25, 1) FROM ledger) AS cap,
           []::BIGINT[] AS ids, key_mark, coalesce(time_mark, TIMESTAMP '2000-01-01') AS time_mark
    FROM marks WHERE state_id IS NOT NULL
    UNION ALL
    SELECT b.round_no + 1, b.cap, coalesce(page.ids, []),
           CASE WHEN len(page.ids) = b.cap THEN last_key ELSE greatest(b.key_mark, last_key) END,
           greatest(b.time_mark, last_change)
    FROM batches b, LATERAL (
        SELECT list(id) AS ids, max(id) AS last_key, max(date_modified) AS last_change
        FROM (
            SELECT id, date_modified, row_number() OVER (ORDER BY id) AS place FROM ledger
            WHERE b.key_mark IS NULL OR id > b.key_mark OR date_modified > b.time_mark
        ) WHERE place <= b.cap
    ) page
    WHERE b.round_no = 0 OR len(b.ids) = b.cap
),
arrivals AS (
    SELECT id, min(round_no) AS round_no FROM (
        SELECT id, 0 AS round_no FROM ledger_mirror
        UNION ALL SELECT unnest(ids), round_no FROM batches
    ) GROUP BY id
)
SELECT round_no, len(ids) AS batch_rows, key_mark, time_mark,
       (SELECT count(*) FROM arrivals a WHERE a.round_no <= b.round_no) AS mirror_rows
FROM batches b WHERE round_no > 0
"""

MIRROR_OVERLAP_SYNC = f"""
WITH {_LEDGER_WATERMARKS_CTE}, {_ACTIONS_CTE},
judged AS (
    SELECT id, date_modified, key_mark IS NULL OR id > key_mark AS new_key,
           coalesce(time_mark, TIMESTAMP '2000-01-01') AS since
    FROM ledger, marks
)
SELECT id, date_modified, replace(action, 'keep', 'same') AS action,
       (new_key OR date_modified > since) IS NOT TRUE AS overlap_only
FROM judged JOIN actions USING (id)
WHERE new_key OR date_modified > since - INTERVAL 2 HOUR
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN action = 'update' AND l.{name} IS DISTINCT FROM m.{name} THEN '{name}' END"
    for name in _LEDGER_COLUMNS
)

MIRROR_DRIFT_AUDIT = f"""
WITH {_LEDGER_WATERMARKS_CTE}, {_ACTIONS_CTE}
SELECT a.id,
       CASE action WHEN 'insert' THEN 'missing' WHEN 'delete' THEN 'orphan' ELSE 'stale' END
           AS drift,
       list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS changed_columns,
       (l.id > key_mark OR l.date_modified > time_mark) IS TRUE AS beyond_marks
FROM marks, actions a LEFT JOIN ledger l ON l.id = a.id LEFT JOIN ledger_mirror m ON m.id = a.id
WHERE action <> 'keep'
"""

MIRROR_FULL_RESYNC = f"""
WITH {_ACTIONS_CTE}
SELECT * FROM ledger JOIN actions USING (id)
UNION ALL
SELECT * FROM ledger_mirror JOIN actions USING (id) WHERE action = 'delete'
"""

SYNC_PLAN = """
SELECT id, table_name, regexp_replace(table_name, '_v2$', '') AS source_table,
       CASE WHEN source_table = 'usage_log' THEN 'secondary' ELSE 'primary' END
           AS source_connection,
       nullif(string_split(column_list, ',')[1], '') AS key_column,
       CASE WHEN key_mark IS NULL AND time_mark IS NULL THEN 'full'
            WHEN key_mark IS NULL AND nullif(change_column, '') IS NULL THEN 'invalid'
            WHEN key_mark IS NULL THEN 'time_only'
            WHEN nullif(change_column, '') IS NULL THEN 'key_only'
            WHEN time_mark IS NULL THEN 'key_or_default_time'
            ELSE 'key_or_time' END AS mode
FROM sync_state WHERE enabled
"""

SYNC_STATE_BACKUP_RESTORE = """
SELECT id, nullif(database_name, '') AS database_name, nullif(table_name, '') AS table_name,
       enabled, key_mark, nullif(change_column, '') AS change_column, time_mark,
       nullif(column_list, '') AS column_list, last_sync_at
FROM sync_state
"""

DELTA_EXTRACT = f"WITH {_ACTIVE_SYNCS_CTE} SELECT * FROM delta"

CAPPED_BATCH = f"""
WITH {_ACTIVE_SYNCS_CTE}
SELECT state_id, row_id,
       CAST(row_number() OVER (PARTITION BY state_id ORDER BY row_id) AS INT) AS place, changed_at,
       count(*) OVER (PARTITION BY state_id) > 100000 AS more_pending
FROM delta WHERE state_id IN (SELECT id FROM running WHERE key_mark IS NOT NULL)
QUALIFY place <= 100000
"""

SYNC_STATE_LOOKUP = f"""
SELECT plan.* EXCLUDE (mode), database_name, change_column, key_mark, time_mark
FROM ({SYNC_PLAN}) plan JOIN sync_state USING (id)
"""


def _ledger_delta_sql(null_column: str) -> str:
    return f"""
    WITH entry AS (
        SELECT * REPLACE (CASE WHEN false THEN {null_column} END AS {null_column}) FROM (
            SELECT first(COLUMNS(*) ORDER BY id) FROM sync_state
            WHERE enabled AND table_name = 'ledger'
        )
    )
    SELECT l.* FROM ledger l, entry
    WHERE (key_mark IS NULL AND time_mark IS NULL) OR l.id > key_mark
       OR CASE change_column WHEN 'trn_date' THEN trn_date WHEN 'date_created' THEN date_created
               WHEN 'date_modified' THEN date_modified
          END > coalesce(time_mark, TIMESTAMP '2000-01-01')
    """


DELTA_KEY_OR_TIME = STAGE_BATCH = _ledger_delta_sql("last_sync_at")
DELTA_DEFAULT_TIME = _ledger_delta_sql("time_mark")
DELTA_KEY_ONLY = _ledger_delta_sql("change_column")
DELTA_TIME_ONLY = _ledger_delta_sql("key_mark")

DROP_STAGED_KEYS = f"SELECT * FROM ledger_mirror ANTI JOIN ({STAGE_BATCH}) USING (id)"

UPSERT = "SELECT * FROM ledger UNION ALL SELECT * FROM ledger_mirror ANTI JOIN ledger USING (id)"

BATCH_WATERMARKS = f"""
WITH {_ACTIVE_SYNCS_CTE}
SELECT id, max(row_id) AS key_mark, max(changed_at) AS time_mark
FROM running LEFT JOIN delta ON state_id = id GROUP BY id
"""

ADVANCE_WATERMARKS = f"""
SELECT s.* REPLACE (
    coalesce(b.key_mark, s.key_mark) AS key_mark, coalesce(b.time_mark, s.time_mark) AS time_mark,
    CASE WHEN b.id IS NULL THEN last_sync_at ELSE TIMESTAMP '2023-08-20' END AS last_sync_at
)
FROM sync_state s LEFT JOIN ({BATCH_WATERMARKS}) b ON b.id = s.id
"""

SYNC_STATE_EXPORT = f"""
SELECT * REPLACE (CAST(enabled AS INT) AS enabled) FROM ({SYNC_STATE_BACKUP_RESTORE})
"""

SYNC_STATE_RESTORE = f"""
WITH restored AS ({SYNC_STATE_BACKUP_RESTORE})
SELECT plan.* EXCLUDE (mode), database_name, change_column, key_mark, time_mark, mode
FROM ({SYNC_PLAN.replace("sync_state", "restored")}) plan JOIN restored USING (id)
"""
