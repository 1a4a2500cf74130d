-- Foreign key values that have no parent row.
SELECT child_table, child_column, parent_table, missing_key, count(*) AS row_count
FROM (
    SELECT 'contract_items', 'contract_id', 'sales_contracts', contract_id
    FROM contract_items ANTI JOIN sales_contracts ON contract_id = sales_contracts.id
    UNION ALL
    SELECT 'sales_contracts', 'user_seq', 'end_users', user_seq
    FROM sales_contracts ANTI JOIN end_users USING (user_seq)
    UNION ALL
    SELECT 'integrated_sales', 'user_seq', 'end_users', user_seq
    FROM integrated_sales ANTI JOIN end_users USING (user_seq)
) AS orphans(child_table, child_column, parent_table, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
