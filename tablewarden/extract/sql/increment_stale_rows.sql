-- Ids that the first 05:00 run to see them exported, and whose last change came at or after that run.
WITH ids AS (
    SELECT id, (min(created_at) - INTERVAL 5 HOUR)::DATE + INTERVAL 29 HOUR AS first_run, max(updated_at) AS last_change
    FROM contract_items
    GROUP BY id
)
SELECT * FROM ids
WHERE last_change >= first_run
  AND id > (SELECT greatest(max(seen.id), 0) FROM contract_items AS seen WHERE created_at < first_run - INTERVAL 1 DAY)
