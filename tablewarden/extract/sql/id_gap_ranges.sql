-- Every unused integer up to the mark, grouped into runs.
WITH mark AS (
    SELECT coalesce(max(last_id), 0) AS last_id FROM extract_control WHERE table_name = 'contract_items'
), unused AS (
    SELECT unnest(generate_series(1, last_id)) AS id FROM mark
    EXCEPT
    SELECT id FROM contract_items
)
SELECT min(id) AS gap_first, max(id) AS gap_last, count(*) AS missing_count
FROM (SELECT id, id - row_number() OVER (ORDER BY id) AS run FROM unused)
GROUP BY run
