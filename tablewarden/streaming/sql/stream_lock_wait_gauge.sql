-- Timely lock waits in ten-minute windows, once all scrapes have arrived.
WITH timely AS (
    SELECT *
    FROM (SELECT instance, scrape_ts, collected_at, 1 AS waits FROM lock_waits
          UNION ALL SELECT instance, scrape_ts, collected_at, 0 FROM global_status)
    WHERE collected_at <= scrape_ts + INTERVAL 1 HOUR
)
SELECT instance, time_bucket(INTERVAL 10 MINUTE, scrape_ts) AS window_start, sum(waits)::BIGINT AS lock_wait_count,
       max(scrape_ts) AS last_scrape_ts
FROM timely
GROUP BY ALL
