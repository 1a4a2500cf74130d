-- The three heaviest patterns of the ten minutes before each scrape with ten or more lock waits.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%' AND timer_wait < 9223372036854775808
), surges AS (
    SELECT instance, scrape_ts, count(*) AS lock_wait_count FROM lock_waits GROUP BY ALL HAVING count(*) >= 10
)
SELECT instance, scrape_ts,
       (row_number() OVER (PARTITION BY instance, scrape_ts ORDER BY sum(timer_wait) DESC, digest_text))::INT
           AS load_rank,
       lock_wait_count, digest_text, count(*) AS statement_count, sum(timer_wait)::DOUBLE / 1e12 AS total_sec
FROM surges JOIN statements USING (instance)
WHERE digest_text IS NOT NULL AND started_at > scrape_ts - INTERVAL 10 MINUTE AND started_at <= scrape_ts
GROUP BY instance, scrape_ts, lock_wait_count, digest_text
QUALIFY load_rank <= 3
