-- InnoDB base tables with enough size, free space and free share to be worth rebuilding.
WITH sized AS (
    SELECT *, data_length::HUGEINT + index_length AS total, data_free::HUGEINT AS free FROM table_catalog
)
SELECT instance, snapshot_ts, table_schema, table_name,
       ((total * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS total_mb,
       ((free * 200 + 1048576) // 2097152 * 0.01)::DECIMAL(24, 2) AS free_mb,
       ((free * 20000 + total) // nullif(total * 2, 0) * 0.01)::DECIMAL(24, 2) AS free_pct,
       printf('OPTIMIZE TABLE `%s`.`%s`;', table_schema, table_name) AS optimize_sql,
       rank() OVER (PARTITION BY instance, snapshot_ts, table_schema
                    ORDER BY free_mb DESC, total_mb DESC) AS report_rank
FROM sized
WHERE table_type = 'BASE TABLE' AND engine = 'InnoDB' AND total >= 256 << 20 AND free >= 32 << 20 AND free * 10 >= total
