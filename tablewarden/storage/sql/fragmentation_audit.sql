-- Measures and tier of every base table in each server's latest snapshot.
WITH latest AS (
    SELECT * FROM table_catalog QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance)
), sized AS (
    SELECT *, data_length::HUGEINT + index_length AS total, data_free::HUGEINT AS free FROM latest
)
SELECT instance, table_schema, table_name, snapshot_ts, engine,
       ((total * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS total_mb,
       ((free * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS free_mb,
       ((free * 20000 + total) // nullif(total * 2, 0) * 0.01)::DECIMAL(24, 2) AS free_pct,
       CASE WHEN total >= 1024 << 20 AND free >= 128 << 20 AND free * 10 >= total THEN 'optimize_now'
            WHEN total >= 256 << 20 AND free >= 32 << 20 AND free * 10 >= total THEN 'review'
            WHEN total >= 40 << 20 AND free >= 4 << 20 AND free * 10 >= total THEN 'monitor'
            WHEN total > 0 AND free >= 4 << 20 AND free * 5 >= total THEN 'hold'
            ELSE 'keep' END AS tier,
       regexp_matches(table_name, 'log|session|history|_h$') AS is_log_like
FROM sized
WHERE table_type = 'BASE TABLE'
