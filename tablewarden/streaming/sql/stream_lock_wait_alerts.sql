-- Every change between calm and high among the timely scrapes, up to the end of the input.
WITH timely AS (
    SELECT *
    FROM (SELECT instance, scrape_ts, collected_at, 1 AS waits FROM lock_waits
          UNION ALL SELECT instance, scrape_ts, collected_at, 0 FROM global_status)
    WHERE collected_at <= scrape_ts + INTERVAL 1 HOUR
), gauge AS (
    SELECT instance, scrape_ts, if(sum(waits) >= 10, 'firing', 'resolved') AS alert_state,
           sum(waits)::BIGINT AS lock_wait_count
    FROM timely
    GROUP BY ALL
)
SELECT * FROM gauge
QUALIFY alert_state <> lag(alert_state, 1, 'resolved') OVER (PARTITION BY instance ORDER BY scrape_ts)
