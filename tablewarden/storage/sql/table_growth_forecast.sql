-- Least-squares lines through each table's sizes, read 30 days after its last measurement.
WITH points AS (
    SELECT *, (data_length::HUGEINT + index_length) / 1048576 AS total_mb, data_free / 1048576 AS free_mb,
           (epoch_us(snapshot_ts) - max(epoch_us(snapshot_ts)) OVER (PARTITION BY instance, table_schema, table_name))
               / 86400e6 - 30 AS day
    FROM table_catalog
    WHERE table_type = 'BASE TABLE' AND total_mb IS NOT NULL AND free_mb IS NOT NULL
)
SELECT instance, table_schema, table_name, count(*) AS measurement_count, max(snapshot_ts) AS last_ts,
       greatest(regr_intercept(total_mb, day), 0) AS forecast_total_mb,
       greatest(regr_intercept(free_mb, day), 0) AS forecast_free_mb
FROM points
GROUP BY ALL
HAVING count(*) >= 3
