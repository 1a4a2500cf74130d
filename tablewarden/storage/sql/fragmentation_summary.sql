-- Tables, size and free space for each of the five tiers and for all together.
WITH tiered AS (
    SELECT *, data_length::HUGEINT + index_length AS total, data_free::HUGEINT AS free,
           CASE WHEN total >= 1024 << 20 AND free >= 128 << 20 AND free * 10 >= total THEN 'optimize_now'
                WHEN total >= 256 << 20 AND free >= 32 << 20 AND free * 10 >= total THEN 'review'
                WHEN total >= 40 << 20 AND free >= 4 << 20 AND free * 10 >= total THEN 'monitor'
                WHEN total > 0 AND free >= 4 << 20 AND free * 5 >= total THEN 'hold'
                ELSE 'keep' END AS tier
    FROM table_catalog
    WHERE table_type = 'BASE TABLE'
)
SELECT instance, snapshot_ts, line AS tier, count(*) FILTER (belongs) AS table_count,
       ((coalesce(sum(total) FILTER (belongs), 0) * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS total_mb,
       ((coalesce(sum(free) FILTER (belongs), 0) * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS free_mb
FROM (
    SELECT *, line IN (tier, 'all') AS belongs
    FROM (SELECT *, unnest(['optimize_now', 'review', 'monitor', 'hold', 'keep', 'all']) AS line FROM tiered)
)
GROUP BY instance, snapshot_ts, line
