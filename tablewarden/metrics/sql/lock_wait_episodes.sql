-- Runs of scrapes with at least ten lock waits; the number of calm scrapes so far tells the runs apart.
WITH gauge AS (
    SELECT instance, scrape_ts, count(blocking_trx_id) AS lock_wait_count
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    LEFT JOIN lock_waits USING (instance, scrape_ts)
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (lock_wait_count < 10) OVER series AS run, lead(scrape_ts) OVER series AS next_ts
    FROM gauge
    WINDOW series AS (PARTITION BY instance ORDER BY scrape_ts)
)
SELECT instance, min(scrape_ts) AS first_ts, max(scrape_ts) AS last_ts, count(*) AS scrape_count,
       max(lock_wait_count) AS peak_count, first(scrape_ts ORDER BY lock_wait_count DESC, scrape_ts) AS peak_ts,
       first(next_ts ORDER BY scrape_ts DESC) AS recovered_ts
FROM runs
WHERE lock_wait_count >= 10
GROUP BY instance, run
