-- Lock waits at every scrape, zeros included.
WITH gauge AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS lock_wait_count
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
)
SELECT * FROM gauge
