-- Each monitored measurement with the table's earliest one at least a month later.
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
SELECT m.instance, m.snapshot_ts, m.table_schema, m.table_name,
       r.snapshot_ts AS recheck_ts, r.tier AS recheck_tier, r.data_free - m.data_free AS free_change
FROM tiered AS m
LEFT JOIN tiered AS r
       ON r.instance = m.instance AND r.table_schema = m.table_schema AND r.table_name = m.table_name
      AND r.snapshot_ts >= m.snapshot_ts + INTERVAL 1 MONTH
WHERE m.tier = 'monitor'
QUALIFY row_number() OVER (PARTITION BY m.instance, m.snapshot_ts, m.table_schema, m.table_name
                           ORDER BY r.snapshot_ts) = 1
