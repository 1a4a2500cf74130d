-- Each measurement beside the table's previous one.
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
SELECT instance, snapshot_ts, table_schema, table_name, tier,
       lag(snapshot_ts) OVER history AS previous_ts, lag(tier) OVER history AS previous_tier,
       (total - lag(total) OVER history)::BIGINT AS total_change, (free - lag(free) OVER history)::BIGINT AS free_change
FROM tiered
WINDOW history AS (PARTITION BY instance, table_schema, table_name ORDER BY snapshot_ts)
