-- Literal statements that make up at least a thousandth of all that have a text.
WITH statements AS (
    SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%'
)
SELECT sql_text, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_statements
FROM statements
WHERE sql_text IS NOT NULL
GROUP BY sql_text
QUALIFY estimated_count * 1000 >= total_statements
