-- The latest statement that each captured thread had started, ranked by session time.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
), running AS (
    SELECT * FROM thread_snapshots JOIN statements USING (instance, thread_id)
    WHERE started_at <= snapshot_ts
    QUALIFY event_id = max(event_id) OVER (PARTITION BY instance, snapshot_ts, thread_id)
)
SELECT instance, snapshot_ts, thread_id, processlist_id, processlist_user, processlist_time,
       ((timer_wait::HUGEINT + 500000) // 1000000 * 0.000001)::DECIMAL(20, 6) AS wait_sec,
       left(sql_text, 500) AS sql_text,
       rank() OVER (PARTITION BY instance, snapshot_ts ORDER BY processlist_time DESC NULLS LAST) AS report_rank
FROM running
