-- Waiters paired with the holders of their table, with each holder's account and latest pattern.
WITH pairs AS (
    SELECT DISTINCT instance, snapshot_ts, object_schema, object_name,
           w.owner_thread_id AS waiter_thread_id, h.owner_thread_id AS holder_thread_id
    FROM metadata_locks AS w JOIN metadata_locks AS h USING (instance, snapshot_ts, object_schema, object_name)
    WHERE w.lock_status = 'PENDING' AND h.lock_status = 'GRANTED' AND w.owner_thread_id <> h.owner_thread_id
)
SELECT p.*, processlist_user AS holder_user, first(digest_text ORDER BY event_id DESC) AS holder_digest
FROM pairs AS p
LEFT JOIN thread_snapshots AS t
       ON t.instance = p.instance AND t.snapshot_ts = p.snapshot_ts AND t.thread_id = holder_thread_id
LEFT JOIN perf_events AS e
       ON e.instance = p.instance AND e.thread_id = holder_thread_id AND started_at <= p.snapshot_ts
      AND event_name LIKE 'statement/%'
GROUP BY ALL
