-- Each thread's ten latest statements and ten latest waits.
SELECT instance, thread_id, event_id,
       CASE WHEN event_name LIKE 'statement/%' THEN 'statement' WHEN event_name LIKE 'wait/%' THEN 'wait' END AS kind,
       (row_number() OVER (PARTITION BY instance, thread_id, kind ORDER BY event_id DESC))::INT AS recency,
       event_name, started_at, timer_wait, sql_text
FROM (SELECT DISTINCT * FROM perf_events)
WHERE kind IS NOT NULL
QUALIFY recency <= 10
