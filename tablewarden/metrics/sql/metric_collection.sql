-- The three default metrics as one long table.
WITH counted AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS waits,
           count(DISTINCT requesting_trx_id) AS waiting, count(DISTINCT blocking_trx_id) AS blocking
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
)
SELECT instance, scrape_ts, metric_name, value_name, 'gauge' AS metric_type, value::DOUBLE AS metric_value
FROM (
    SELECT instance, scrape_ts, 'mysql_innodb_lock_waits_current', 'lock_wait_count', waits FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_lock_wait_transactions', 'waiting', waiting FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_lock_wait_transactions', 'blocking', blocking FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_slow_queries_total', 'slow_queries', max(variable_value::BIGINT)
    FROM global_status
    WHERE lower(variable_name) = 'slow_queries' AND regexp_full_match(variable_value, '[0-9]{1,18}')
    GROUP BY instance, scrape_ts
) AS series(instance, scrape_ts, metric_name, value_name, value)
