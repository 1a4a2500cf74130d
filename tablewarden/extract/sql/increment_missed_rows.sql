-- Ids at or under the mark that the first run able to see them starts from.
WITH entries AS (
    SELECT id, created_at, (created_at - INTERVAL 5 HOUR)::DATE + INTERVAL 29 HOUR AS first_run
    FROM contract_items
    WHERE created_at IS NOT NULL
)
SELECT DISTINCT id, created_at, first_run,
       greatest(0, max(id) OVER (ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING))
           AS mark_before
FROM entries
QUALIFY id <= mark_before
