-- Each server's twenty patterns with the greatest total time.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
), totals AS (
    SELECT instance, digest_text AS pattern, count(*) AS count_star, sum(coalesce(timer_wait, 0))::HUGEINT AS picos,
           sum(coalesce(rows_examined, 0))::BIGINT AS sum_rows_examined
    FROM statements
    GROUP BY ALL
)
SELECT instance,
       (row_number() OVER (PARTITION BY instance ORDER BY picos DESC, pattern NULLS LAST))::INT AS load_rank,
       left(pattern, 200) AS digest_text, count_star,
       ((picos + 500000000) // 1000000000 * 0.001)::DECIMAL(30, 3) AS total_sec,
       ((picos + 500000 * count_star) // (1000000 * count_star) * 0.000001)::DECIMAL(20, 6) AS avg_sec,
       sum_rows_examined
FROM totals
QUALIFY load_rank <= 20
