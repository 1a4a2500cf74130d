-- Top-level statements by server, day and the account under which their thread was last captured.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
), accounts AS (
    SELECT instance, thread_id, first(processlist_user ORDER BY snapshot_ts DESC) AS account
    FROM thread_snapshots
    WHERE processlist_user IS NOT NULL
    GROUP BY ALL
)
SELECT instance, started_at::DATE AS event_date, account, count(*) AS statement_count,
       count(DISTINCT thread_id) AS session_count,
       coalesce(sum(try_cast(timer_wait AS BIGINT)), 0) / 1e12 AS total_sec,
       sum(coalesce(rows_examined, 0))::BIGINT AS rows_examined
FROM statements LEFT JOIN accounts USING (instance, thread_id)
WHERE nesting_event_id IS NULL
GROUP BY ALL
