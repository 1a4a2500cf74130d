-- Each server's thousand latest statements.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
)
SELECT instance, thread_id, event_id,
       (row_number() OVER (PARTITION BY instance ORDER BY started_at DESC, thread_id DESC, event_id DESC))::INT
           AS recency,
       started_at, timer_wait, digest_text, sql_text
FROM statements
QUALIFY recency <= 1000
