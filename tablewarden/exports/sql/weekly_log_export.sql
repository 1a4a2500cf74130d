-- Rows of each server log by the ISO week in which they were collected.
SELECT printf('%s_%d_%02d.csv', table_name, isoyear(collected_at), week(collected_at)) AS dataset_name, table_name,
       count(*) AS row_count, min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM (
    SELECT 'perf_events' AS table_name, collected_at FROM perf_events
    UNION ALL SELECT 'lock_waits', collected_at FROM lock_waits
    UNION ALL SELECT 'global_status', collected_at FROM global_status
)
GROUP BY ALL
