-- Each thread's statement with the greatest event id.
SELECT instance, thread_id, event_id, started_at,
       ((timer_wait::HUGEINT + 500000) // 1000000 * 0.000001)::DECIMAL(20, 6) AS wait_sec,
       left(sql_text, 500) AS sql_text
FROM perf_events
WHERE event_name LIKE 'statement/%'
QUALIFY row_number() OVER (PARTITION BY instance, thread_id ORDER BY event_id DESC) = 1
