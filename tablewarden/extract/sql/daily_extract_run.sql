-- The manifest of the run for 2026-07-01, started on 2026-07-02 at 05:00.
WITH mark AS (
    SELECT coalesce(max(last_id), 0) FROM extract_control WHERE table_name = 'contract_items'
)
SELECT *, '2026/07/01/' || table_name || '.csv' AS path
FROM (
    SELECT 'integrated_sales' AS table_name, 'full_snapshot' AS extract_mode, count(*) AS row_count,
           NULL::BIGINT AS new_last_id
    FROM (SELECT DISTINCT * FROM integrated_sales)
    UNION ALL
    SELECT 'sales_contracts', 'year_snapshot(issue_date)', count(*), NULL
    FROM (SELECT DISTINCT * FROM sales_contracts WHERE issue_date >= '20260101' AND issue_date < '20270101')
    UNION ALL
    SELECT 'end_users', 'created_at_last_1day', count(*), NULL
    FROM (SELECT DISTINCT * FROM end_users WHERE created_at >= TIMESTAMP '2026-07-01 05:00:00')
    UNION ALL
    SELECT 'contract_items', 'id(id)', count(*), coalesce(max(id), (FROM mark))
    FROM (SELECT DISTINCT * FROM contract_items WHERE id > (FROM mark))
)
