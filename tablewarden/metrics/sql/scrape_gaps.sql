-- Pauses between scrapes that exceed one and a half of the server's most frequent one.
WITH pauses AS (
    SELECT instance, lag(scrape_ts) OVER (PARTITION BY instance ORDER BY scrape_ts) AS gap_start, scrape_ts AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start) + 999999) // 1000000 AS gap_seconds
    FROM (SELECT instance, scrape_ts FROM global_status UNION SELECT instance, scrape_ts FROM lock_waits)
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT instance, first(gap_seconds ORDER BY times DESC, gap_seconds) AS usual_seconds
    FROM (SELECT instance, gap_seconds, count(*) AS times FROM pauses GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, floor(gap_seconds / usual_seconds + 0.5)::BIGINT - 1 AS missed_scrapes
FROM pauses JOIN usual USING (instance)
WHERE gap_seconds > 1.5 * usual_seconds
