-- Scrapes with at least ten lock waits, at least five more than at the scrape before.
WITH gauge AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS lock_wait_count
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
)
SELECT instance, scrape_ts, lag(scrape_ts) OVER series AS previous_ts, lock_wait_count,
       lag(lock_wait_count, 1, 0) OVER series AS previous_count, lock_wait_count - previous_count AS rise
FROM gauge
WINDOW series AS (PARTITION BY instance ORDER BY scrape_ts)
QUALIFY lock_wait_count >= 10 AND rise >= 5
