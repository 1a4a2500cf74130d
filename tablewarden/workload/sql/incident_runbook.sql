-- The five checks for every captured session, from all events that its thread had started by then.
WITH events AS (
    SELECT DISTINCT *, event_name LIKE 'statement/%' AS is_statement,
           event_name LIKE 'wait/synch/%' OR event_name LIKE 'wait/lock/metadata%' AS is_wait
    FROM perf_events
), sessions AS (
    SELECT t.instance, snapshot_ts, t.thread_id, processlist_user,
           max(event_id) FILTER (is_statement) AS statement_id,
           first(digest_text ORDER BY event_id DESC) FILTER (is_statement) AS digest_text,
           first(event_name ORDER BY event_id DESC) FILTER (is_wait) AS wait_name,
           coalesce(max(event_id, 10) FILTER (is_statement), []) AS recent_statement_ids
    FROM thread_snapshots AS t
    LEFT JOIN events AS e ON e.instance = t.instance AND e.thread_id = t.thread_id AND started_at <= snapshot_ts
    GROUP BY ALL
), locks AS (
    SELECT instance, snapshot_ts, owner_thread_id AS thread_id,
           count(*) FILTER (lock_status = 'GRANTED') AS granted, count(*) FILTER (lock_status = 'PENDING') AS pending
    FROM metadata_locks
    GROUP BY ALL
), digests AS (
    SELECT instance, digest_text, count(*) AS digest_count, sum(coalesce(timer_wait, 0)) AS digest_timer_wait
    FROM events
    WHERE is_statement
    GROUP BY ALL
)
SELECT instance, snapshot_ts, thread_id, processlist_user, statement_id, digest_text, wait_name,
       coalesce(granted, 0) AS granted_locks, coalesce(pending, 0) AS pending_locks, recent_statement_ids,
       digest_count, digest_timer_wait
FROM sessions
LEFT JOIN locks USING (instance, snapshot_ts, thread_id)
LEFT JOIN digests USING (instance, digest_text)
