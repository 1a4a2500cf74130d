-- The lines of the three default metrics in the Prometheus text format, for server names that need no escaping.
WITH counted AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS waits,
           count(DISTINCT requesting_trx_id) AS waiting, count(DISTINCT blocking_trx_id) AS blocking
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
)
SELECT printf('%s{instance="%s"%s} %d %d', metric, instance, label, value, epoch_us(scrape_ts) // 1000) AS line
FROM (
    SELECT instance, scrape_ts, 'mysql_innodb_lock_waits_current', '', waits FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_lock_wait_transactions', ',value="waiting"', waiting FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_lock_wait_transactions', ',value="blocking"', blocking FROM counted
    UNION ALL
    SELECT instance, scrape_ts, 'mysql_slow_queries_total', '', max(variable_value::BIGINT)
    FROM global_status
    WHERE lower(variable_name) = 'slow_queries' AND regexp_full_match(variable_value, '[0-9]{1,18}')
    GROUP BY instance, scrape_ts
) AS series(instance, scrape_ts, metric, label, value)
UNION ALL
SELECT unnest(['# HELP ' || metric || ' ' || help, '# TYPE ' || metric || ' gauge'])
FROM (
    VALUES ('mysql_innodb_lock_waits_current', 'Row-lock waits that the server listed at the scrape'),
           ('mysql_slow_queries_total', 'Slow queries since the server last started'),
           ('mysql_lock_wait_transactions',
            'Transactions that wait for a row lock, and that hold one which others wait for')
) AS metrics(metric, help)
