-- The slow-query status variable at every scrape that reported it.
SELECT instance, scrape_ts, 'mysql_slow_queries_total' AS metric_name, 'gauge' AS metric_type,
       max(CASE WHEN regexp_full_match(variable_value, '[0-9]{1,18}') THEN variable_value::BIGINT END) AS slow_queries
FROM global_status
WHERE lower(variable_name) = 'slow_queries'
GROUP BY instance, scrape_ts
