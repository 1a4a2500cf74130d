-- The control table after three marks have been moved up to their tables' largest keys.
WITH largest AS (
    SELECT 'contract_items' AS table_name, max(id) AS key FROM contract_items
    UNION ALL
    SELECT 'end_users', max(user_seq) FROM end_users
    UNION ALL
    SELECT 'sales_contracts', max(split_part(text, '.', 1)::BIGINT)
    FROM (SELECT regexp_replace(contract_no, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS text
          FROM sales_contracts)
    WHERE regexp_full_match(text, '[0-9]{1,18}(\.[0-9]+)?')
), compared AS (
    SELECT table_name, last_id, key, control.table_name IS NOT NULL AS existed,
           coalesce(key > coalesce(last_id, 0), false) AS advances
    FROM extract_control AS control FULL JOIN largest USING (table_name)
)
SELECT table_name, last_id AS previous_last_id, if(advances, key, last_id) AS last_id,
       CASE WHEN NOT advances THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS change
FROM compared
WHERE existed OR advances
