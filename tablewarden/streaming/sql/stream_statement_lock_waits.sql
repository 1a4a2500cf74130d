-- Each long lock wait with the latest statement of its thread that was running when it began.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
), waits AS (
    SELECT DISTINCT * FROM perf_events
    WHERE event_name LIKE 'wait/lock/%' AND timer_wait >= 1000000000000 AND timer_wait < 9223372036854775808
)
SELECT w.instance, w.thread_id, w.event_id, w.object_schema, w.object_name, w.timer_wait::DOUBLE / 1e12 AS wait_sec,
       s.event_id AS statement_id, s.digest_text
FROM waits AS w
LEFT JOIN statements AS s
       ON s.instance = w.instance AND s.thread_id = w.thread_id AND s.event_id < w.event_id
      AND s.started_at BETWEEN w.started_at - INTERVAL 1 HOUR AND w.started_at
      AND (s.timer_wait IS NULL OR s.timer_wait >= (epoch_us(w.started_at) - epoch_us(s.started_at))::HUGEINT * 1000000)
      AND s.collected_at BETWEEN w.collected_at - INTERVAL 1 HOUR AND w.collected_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY w.instance, w.thread_id, w.event_id ORDER BY s.event_id DESC) = 1
