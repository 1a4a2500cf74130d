-- Patterns whose median time has at least doubled since 2026-01-01.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%' AND timer_wait < 9223372036854775808
), sides AS (
    SELECT digest_text,
           list(timer_wait ORDER BY timer_wait) FILTER (started_at < TIMESTAMP '2026-01-01') AS earlier,
           list(timer_wait ORDER BY timer_wait) FILTER (started_at >= TIMESTAMP '2026-01-01') AS later
    FROM statements
    WHERE digest_text IS NOT NULL
    GROUP BY ALL
)
SELECT digest_text, len(earlier) AS count_before, len(later) AS count_after,
       earlier[(count_before + 1) // 2] AS median_before, later[(count_after + 1) // 2] AS median_after,
       median_after::DOUBLE / median_before::DOUBLE AS slowdown
FROM sides
WHERE count_before >= 5 AND count_after >= 5 AND median_before > 0 AND median_after >= 2 * median_before
