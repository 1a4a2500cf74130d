-- Daily figures of the gauge for each server and for the fleet.
WITH gauge AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS lock_wait_count
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
)
SELECT scrape_ts::DATE AS scrape_date, instance, count(*) AS scrape_count,
       count(*) FILTER (lock_wait_count > 0) AS waiting_scrapes, avg(lock_wait_count) AS avg_count,
       max(lock_wait_count) AS max_count, list_sort(list(lock_wait_count))[(count(*) * 95 + 99) // 100] AS p95_count
FROM gauge
GROUP BY GROUPING SETS ((scrape_date, instance), (scrape_date))
