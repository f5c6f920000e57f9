"""DuckDB SQL equivalents of the data movement queries."""

ACCESS_LOG_AFTER_CSV = """
    id, user_id, nullif(ip_address, '') AS ip_address, nullif(user_agent, '') AS user_agent,
    nullif(browser_type, '') AS browser_type, nullif(browser_version, '') AS browser_version,
    nullif(os_type, '') AS os_type, nullif(os_version, '') AS os_version,
    nullif(app_type, '') AS app_type, nullif(remarks, '') AS remarks, date_created,
    nullif(created_by, '') AS created_by, subscriber_id, nullif(url, '') AS url,
    nullif(sapi_name, '') AS sapi_name, nullif(emp_id, '') AS emp_id,
    nullif(accessed_from, '') AS accessed_from
"""

ACCESS_LOG_HOURLY_EXPORT = f"""
SELECT date_trunc('hour', date_created) AS interval_start, {ACCESS_LOG_AFTER_CSV}
FROM access_log WHERE date_created IS NOT NULL
UNION
SELECT date_created - INTERVAL 1 HOUR, {ACCESS_LOG_AFTER_CSV}
FROM access_log WHERE date_created = date_trunc('hour', date_created)
"""

ACCESS_LOG_REPLICATE = """
SELECT DISTINCT *, date_trunc('hour', date_created) AS slice_start
FROM access_log WHERE date_created < TIMESTAMP '2023-08-20'
"""

ACCESS_LOG_ARCHIVE_PURGE = """
SELECT DISTINCT *,
       CASE WHEN date_created <= TIMESTAMP '2023-08-18' THEN 'archive' ELSE 'source' END AS place
FROM access_log
"""

LEDGER_LAGGED_COPY = """
SELECT *, time_bucket(INTERVAL 10 MINUTE, date_modified + INTERVAL 7 DAY) AS run_start
FROM ledger WHERE run_start + INTERVAL 10 MINUTE <= TIMESTAMP '2023-08-20'
"""

LEDGER_DOCUMENT_LOAD = (
    "SELECT *, id // 1000 - CAST(id % 1000 < 0 AS INT) AS range_no FROM ledger"
)

LEDGER_PAYMENT_TABLE = """
SELECT subscriber_id, trn_no, trn_date, payment_id, payment_date, p.id
FROM ledger l LEFT JOIN payments p ON p.id = l.payment_id
WHERE trn_date BETWEEN TIMESTAMP '2023-08-01' AND TIMESTAMP '2023-08-10'
"""

SUBSCRIBER_BALANCE_TABLE = """
WITH checked AS (
    SELECT *, if(debit_credit = 'C', amount, NULL) AS credit,
           if(debit_credit = 'D', amount, NULL) AS debit,
           end_balance <> CAST(coalesce(credit, -debit) AS DECIMAL(28, 2))
               + lag(end_balance) OVER (PARTITION BY subscriber_id ORDER BY id) AS is_break
    FROM ledger WHERE subscriber_id IS NOT NULL
)
SELECT subscriber_id, CAST(date_created AS DATE) AS created_on, count(*) AS bookings,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(28, 2)) AS credits,
       CAST(coalesce(sum(debit), 0) AS DECIMAL(28, 2)) AS debits,
       last(end_balance ORDER BY id) AS closing_balance,
       count(*) FILTER (is_break) AS breaks, count(*) FILTER (is_break IS NULL) AS unchecked
FROM checked GROUP BY subscriber_id, created_on
"""

DAY_FOLDER_LANDING = """
SELECT CAST(date_modified AS DATE) AS date_modified_day, count(*) AS row_count
FROM ledger GROUP BY ALL
"""

LEDGER_PAYMENT_GAPS = """
SELECT CAST(trn_date AS DATE) AS trn_day, count(*) AS bookings,
       count(*) FILTER (payment_id IS NULL OR payment_id = 0) AS no_reference,
       count(*) FILTER (payment_id <> 0 AND p.id IS NULL) AS dangling,
       count(*) FILTER (p.id <> 0 AND payment_date IS NULL) AS undated,
       count(*) FILTER (p.id <> 0 AND payment_date IS NOT NULL) AS matched,
       count(DISTINCT payment_id) FILTER (payment_id <> 0 AND p.id IS NULL) AS dangling_ids
FROM ledger l LEFT JOIN payments p ON p.id = l.payment_id
GROUP BY trn_day
"""

VOUCHER_REVENUE_EXTRACT = """
SELECT CAST(trn_date AS DATE) AS revenue_date, id, voucher_id, subscriber_id, site_id, trn_date,
       amount, currency
FROM ledger WHERE voucher_id IS NOT NULL AND revenue_date = DATE '2023-08-15'
"""

VOUCHER_REVENUE_ROLLUP = """
WITH sales AS (
    SELECT coalesce(nullif(upper(trim(currency, ' ')), ''), '-') AS currency,
           CAST(trn_date AS DATE) AS revenue_date, site_id, voucher_id, amount
    FROM ledger WHERE voucher_id IS NOT NULL AND trn_date IS NOT NULL
),
levels AS (
    SELECT 'site' AS level, * FROM sales
    UNION ALL SELECT 'day', * REPLACE (NULL AS site_id) FROM sales
    UNION ALL SELECT 'total', * REPLACE (NULL AS revenue_date, NULL AS site_id) FROM sales
)
SELECT level, currency, revenue_date, site_id, count(*) AS bookings,
       count(DISTINCT voucher_id) AS vouchers,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS revenue
FROM levels GROUP BY ALL
"""

LATE_ROW_AUDIT = """
WITH written AS (
    SELECT date_created, date_trunc('hour', date_created) AS hour_start,
           max(date_created) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS frontier
    FROM (SELECT DISTINCT id, date_created FROM access_log WHERE date_created IS NOT NULL)
)
SELECT hour_start, count(*) AS row_count,
       count(*) FILTER (date_trunc('hour', frontier) > hour_start) AS late_rows,
       max((epoch_us(frontier) - epoch_us(date_created)) // 1000000)
           FILTER (date_trunc('hour', frontier) > hour_start) AS max_delay_s
FROM written GROUP BY hour_start
"""

_SENTENCES_CTE = r"""
items AS (
    SELECT captured_at, conn_id, line_no,
           body ->> '$.items[0].name' AS name, body ->> '$.items[0].category' AS category,
           body ->> '$.items[0].kind' AS kind, body ->> '$.items[0].instructions' AS instructions
    FROM (
        SELECT DISTINCT captured_at, conn_id, line_no,
               CASE WHEN json_valid(line) THEN line END AS body
        FROM collector_lines WHERE kind = 'feed'
    )
),
sentences AS (
    SELECT captured_at, conn_id, line_no, feed,
           regexp_replace(text, '[\r\n]+', ' ', 'g') AS sentence
    FROM (
        SELECT *, 'info' AS feed,
               name || ' is a(n) ' || kind || ' cocktail from category ' || category || '.' AS text
        FROM items
        UNION ALL
        SELECT *, 'instructions', 'See how to prepare ' || name || ': ' || instructions FROM items
    ) WHERE text IS NOT NULL
)"""

FEED_PRODUCE = f"WITH {_SENTENCES_CTE} SELECT feed, sentence FROM sentences"

FEED_CONSUME = f"""
WITH {_SENTENCES_CTE}
SELECT row_number() OVER (ORDER BY feed, captured_at, conn_id, line_no) AS position, feed, sentence
FROM sentences
"""

INTERVAL_CLOSED = """
SELECT subscriber_id, trn_no, trn_date, payment_id FROM ledger
WHERE trn_date BETWEEN TIMESTAMP '2023-08-01' AND TIMESTAMP '2023-08-10'
"""

INTERVAL_LAGGED = f"SELECT id, date_modified, run_start FROM ({LEDGER_LAGGED_COPY})"

RELATIVE_DATE_EXTRACT = VOUCHER_REVENUE_EXTRACT

LEDGER_PAYMENT_JOIN = """
SELECT subscriber_id, trn_no, trn_date, payment_id, payment_date, p.id
FROM ledger l LEFT JOIN payments p ON p.id = l.payment_id WHERE trn_date IS NOT NULL
"""

REPLACE_TABLE_AS = f"SELECT * FROM ({LEDGER_PAYMENT_JOIN}) WHERE id IS NOT NULL"

KEY_RANGE_LOAD = """
SELECT id // 1000 - CAST(id % 1000 < 0 AS INT) AS range_no, count(*) AS documents,
       min(id) AS first_id, max(id) AS last_id
FROM payments GROUP BY range_no
"""

DOCUMENT_EXPORT = "SELECT * FROM job_runs"

INTERVAL_CSV_EXPORT = """
SELECT date_trunc('hour', payment_date) AS interval_start, * FROM payments
WHERE payment_date IS NOT NULL
UNION ALL
SELECT payment_date - INTERVAL 1 HOUR, * FROM payments
WHERE payment_date = date_trunc('hour', payment_date)
"""

LAGGED_TABLE_COPY = """
SELECT *, time_bucket(INTERVAL 10 MINUTE, payment_date + INTERVAL 7 DAY) AS run_start
FROM payments WHERE run_start + INTERVAL 10 MINUTE <= TIMESTAMP '2023-08-20'
"""

INTERVAL_REPLICATE = """
SELECT *, date_trunc('hour', date_created) AS slice_start
FROM ledger WHERE date_created < TIMESTAMP '2023-08-20'
"""

JSON_FIRST_ITEM = f"WITH {_SENTENCES_CTE} SELECT * FROM items"

TEXT_APPEND = f"""
SELECT feed, count(*) AS lines, CAST(sum(length(sentence)) AS BIGINT) AS characters
FROM ({FEED_PRODUCE}) GROUP BY feed
"""

TEXT_CONCAT = f"""
SELECT feed, min(position) AS first_position, max(position) AS last_position,
       last(sentence ORDER BY position) AS last_sentence
FROM ({FEED_CONSUME}) GROUP BY feed
"""
