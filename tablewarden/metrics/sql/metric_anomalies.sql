-- Running threads from 2026 on, scored against the median and its absolute deviation before.
WITH readings AS (
    SELECT instance, scrape_ts, hour(scrape_ts) // 6 AS block, max(variable_value::BIGINT) AS threads_running
    FROM global_status
    WHERE lower(variable_name) = 'threads_running' AND regexp_full_match(variable_value, '[0-9]{1,18}')
    GROUP BY ALL
), training AS (
    SELECT *, median(threads_running) OVER (PARTITION BY instance, block) AS baseline
    FROM readings
    WHERE scrape_ts < TIMESTAMP '2026-01-01'
), usual AS (
    SELECT instance, block, baseline, greatest(median(abs(threads_running - baseline)), 1) AS spread
    FROM training
    GROUP BY ALL
)
SELECT instance, scrape_ts, threads_running, baseline, spread, (threads_running - baseline) / spread AS score,
       coalesce(score >= 5, false) AS is_anomaly
FROM readings LEFT JOIN usual USING (instance, block)
WHERE scrape_ts >= TIMESTAMP '2026-01-01'
