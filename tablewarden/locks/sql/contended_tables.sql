-- Signs of contention per table, beside its current size.
WITH latest AS (
    SELECT * FROM table_catalog QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance)
), signs AS (
    SELECT instance, object_schema, object_name, 'row lock' AS sign, 0 AS picos FROM lock_waits
    UNION ALL
    SELECT instance, object_schema, object_name, 'pending', 0 FROM metadata_locks WHERE lock_status = 'PENDING'
    UNION ALL
    SELECT instance, object_schema, object_name, 'event', coalesce(try_cast(timer_wait AS BIGINT), 0)
    FROM (SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'wait/lock/%')
)
SELECT signs.instance, object_schema, object_name, count(*) FILTER (sign = 'row lock') AS row_lock_waits,
       count(*) FILTER (sign = 'pending') AS pending_locks, count(*) FILTER (sign = 'event') AS lock_events,
       sum(picos) / 1e12 AS lock_seconds, data_length + index_length AS total_bytes
FROM signs
LEFT JOIN latest ON latest.instance = signs.instance AND table_schema = object_schema AND table_name = object_name
WHERE object_schema IS NOT NULL AND object_name IS NOT NULL
GROUP BY ALL
