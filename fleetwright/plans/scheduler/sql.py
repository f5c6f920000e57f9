"""DuckDB SQL equivalents of the scheduler reports. Message text is free-form, so it is omitted."""

RUN_STATUS_NOTICES = """
SELECT id, job_id, run_id, state,
       CASE WHEN state = 'failed'
            THEN list_filter(tasks, lambda task: task.state = 'failed')[1].task_id
       END AS failed_task,
       strftime(
           execution_date + INTERVAL 7 HOUR
               + to_minutes(CASE WHEN external_trigger THEN 0 ELSE coalesce(period_minutes, 0) END),
           '%Y-%m-%d, %H:%M:%S'
       ) AS local_time
FROM job_runs LEFT JOIN job_defs USING (job_id) WHERE state IN ('success', 'failed')
"""

RUN_STATUS_MESSAGES = f"SELECT id, local_time FROM ({RUN_STATUS_NOTICES})"

_RUN_ID_TIMES_CTES = r"""
pieces AS (
    SELECT id, run_id, unnest(regexp_extract(
        CASE WHEN contains(run_id, '__') THEN run_id[instr(run_id, '__') + 2:] ELSE '' END,
        '^(\d{4}-\d\d-\d\d)(?:T| |, )(\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ))
    FROM job_runs
),
times AS (
    SELECT id, run_id,
           coalesce(TRY_CAST(sign || hours AS INT) * 60 + TRY_CAST(sign || minutes AS INT), 0)
               AS ahead,
           CASE WHEN abs(ahead) <= 18 * 60 AND clock < '24' AND day >= '0001'
                THEN TRY_CAST(day || ' ' || clock AS TIMESTAMP) - to_minutes(ahead) END AS utc_ts
    FROM pieces
)"""

NORMALIZE_TIMESTAMPS = (
    f"WITH {_RUN_ID_TIMES_CTES} SELECT DISTINCT run_id, utc_ts FROM times"
)

NORMALIZE_RUN_TIMESTAMPS = f"""
WITH {_RUN_ID_TIMES_CTES}
SELECT id, utc_ts, utc_ts - INTERVAL 7 DAY AS lagged_ts,
       strftime(utc_ts + INTERVAL 7 HOUR, '%Y-%m-%d, %H:%M:%S') AS local_text,
       CAST(utc_ts + INTERVAL 7 HOUR AS DATE) AS local_date,
       CAST(minute(utc_ts) AS INT) AS local_minute
FROM times
"""

JOB_RELIABILITY = """
WITH numbered AS (
    SELECT *, state = 'failed' AS failed,
           count(*) FILTER (state = 'success')
               OVER (PARTITION BY job_id ORDER BY execution_date, id) AS successes
    FROM job_runs WHERE state IN ('success', 'failed')
),
streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY job_id, successes) AS streak FROM numbered
)
SELECT job_id, count(*) AS runs, count(*) FILTER (failed) AS failures,
       max(streak) AS longest_streak, last(streak ORDER BY successes) AS current_streak,
       max(execution_date) FILTER (NOT failed) AS last_success_at,
       median(epoch_us(end_date) - epoch_us(start_date)) FILTER (NOT failed) / 1e6
           AS median_duration_s
FROM streaks GROUP BY job_id
"""

MISSED_SCHEDULE_INTERVALS = """
WITH pairs AS (
    SELECT job_id, to_minutes(period_minutes) AS period, execution_date AS next_run,
           lag(execution_date) OVER (PARTITION BY job_id ORDER BY execution_date) AS previous_run
    FROM job_runs JOIN job_defs USING (job_id) WHERE NOT external_trigger AND period_minutes > 0
),
gaps AS (SELECT *, range(previous_run + period, next_run, period) AS times FROM pairs)
SELECT job_id, previous_run, next_run, len(times) AS missed, times[1] AS first_missed,
       times[-1] AS last_missed
FROM gaps WHERE missed > 0
"""

SIGNALS_CTES = """
awaited AS (
    SELECT job_id, unnest(list_distinct(waits_for)) AS signal,
           CAST(len(list_distinct(waits_for)) AS INT) AS signals
    FROM job_defs
),
heard AS (
    SELECT * FROM awaited JOIN (
        SELECT unnest(emits) AS signal, end_date AS raised_at
        FROM job_runs JOIN job_defs USING (job_id)
        WHERE state = 'success' AND end_date IS NOT NULL
    ) USING (signal)
)"""

SIGNAL_TRIGGER_REPLAY = f"""
WITH RECURSIVE {SIGNALS_CTES},
firings AS (
    SELECT DISTINCT job_id, 0 AS firing_no, TIMESTAMP '-infinity' AS fired_at,
           NULL::TIMESTAMP AS first_signal_at
    FROM awaited
    UNION ALL
    SELECT job_id, firing_no + 1, max(next_raise), min(next_raise)
    FROM (
        SELECT job_id, firing_no, signals, signal, min(raised_at) AS next_raise
        FROM firings JOIN heard USING (job_id) WHERE raised_at > fired_at GROUP BY ALL
    ) GROUP BY job_id, firing_no, signals HAVING count(*) = signals
)
SELECT * FROM firings WHERE firing_no > 0
"""
