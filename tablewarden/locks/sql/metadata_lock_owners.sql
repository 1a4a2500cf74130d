-- Every metadata lock with its owner's session, ranked by object and status.
SELECT l.instance, l.snapshot_ts, object_schema, object_name, lock_type, lock_status, processlist_id, processlist_user,
       rank() OVER (PARTITION BY l.instance, l.snapshot_ts
                    ORDER BY object_schema NULLS FIRST, object_name NULLS FIRST, lock_status) AS report_rank
FROM metadata_locks AS l
LEFT JOIN thread_snapshots AS t
       ON t.instance = l.instance AND t.snapshot_ts = l.snapshot_ts AND t.thread_id = l.owner_thread_id
