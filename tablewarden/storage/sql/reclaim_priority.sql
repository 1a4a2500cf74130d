-- Each server's current tables of the three upper tiers by free space, with running totals.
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
SELECT instance, table_schema, table_name, tier, row_number() OVER steps AS step_no,
       (sum(free) OVER steps)::DECIMAL(38, 0) AS freed_bytes,
       (sum(total) OVER steps)::DECIMAL(38, 0) AS rewritten_bytes,
       sum(free) OVER steps / sum(free) OVER (PARTITION BY instance) AS freed_share
FROM tiered
WHERE tier IN ('optimize_now', 'review', 'monitor')
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM table_catalog WHERE instance = tiered.instance)
WINDOW steps AS (PARTITION BY instance ORDER BY free DESC, total, table_schema, table_name)
