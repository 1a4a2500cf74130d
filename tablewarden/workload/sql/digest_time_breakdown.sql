-- Stages and waits by the pattern of the statement directly above them, or above their stage.
WITH events AS (
    SELECT DISTINCT * FROM perf_events
)
SELECT CASE WHEN p.event_name LIKE 'statement/%' THEN p.digest_text
            WHEN p.event_name LIKE 'stage/%' AND g.event_name LIKE 'statement/%' THEN g.digest_text END AS digest_text,
       e.event_name, count(*) AS event_count,
       coalesce(sum(try_cast(e.timer_wait AS BIGINT)), 0) / 1e12 AS total_sec
FROM events AS e
LEFT JOIN events AS p ON p.instance = e.instance AND p.thread_id = e.thread_id AND p.event_id = e.nesting_event_id
LEFT JOIN events AS g ON g.instance = p.instance AND g.thread_id = p.thread_id AND g.event_id = p.nesting_event_id
WHERE e.event_name LIKE 'stage/%' OR e.event_name LIKE 'wait/%'
GROUP BY ALL
