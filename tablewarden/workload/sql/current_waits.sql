-- Each thread's synchronisation or metadata-lock wait with the greatest event id.
SELECT instance, thread_id, event_id, event_name, started_at, object_schema, object_name,
       ((timer_wait::HUGEINT + 500000) // 1000000 * 0.000001)::DECIMAL(20, 6) AS wait_sec
FROM perf_events
WHERE event_name LIKE 'wait/synch/%' OR event_name LIKE 'wait/lock/metadata%'
QUALIFY row_number() OVER (PARTITION BY instance, thread_id ORDER BY event_id DESC) = 1
