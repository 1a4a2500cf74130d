-- Each row as its texts, its one text declared a date or time, and the nulls of its other columns.
WITH source AS (
    SELECT 'contract_items' AS table_name, [memo] AS texts, ends_on AS dated, 10 AS width,
           10 - list_count([id::TEXT, contract_id::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT,
                            discount_rate::TEXT, is_trial::TEXT, starts_on::TEXT, created_at::TEXT, updated_at::TEXT]) AS nulls
    FROM contract_items
    UNION ALL
    SELECT 'end_users', [company_name, email, channel_code, settings_json, left(regexp_replace(call_time, '[\x00\r]', '', 'g'), 8)],
           last_login, 19, 3 - list_count([user_seq::TEXT, is_active::TEXT, created_at::TEXT])
    FROM end_users
    UNION ALL
    SELECT 'extract_control', [table_name], NULL, NULL, (last_id IS NULL)::INT FROM extract_control
    UNION ALL
    SELECT 'integrated_sales', [channel_code, currency, note], closed_on, 10,
           5 - list_count([user_seq::TEXT, product_id::TEXT, sales_year::TEXT, sales_month::TEXT, amount::TEXT])
    FROM integrated_sales
    UNION ALL
    SELECT 'sales_contracts', [contract_no, issue_date, currency, contract_status, remark], NULL, NULL,
           4 - list_count([id::TEXT, user_seq::TEXT, amount::TEXT, created_at::TEXT])
    FROM sales_contracts
), judged AS (
    SELECT table_name,
           [kept FOR kept IN [regexp_replace(text, '[\x00\r]', '', 'g') FOR text IN texts] IF kept NOT IN ('', '__NULL__', '\N')] AS stored,
           nullif(nullif(nullif(left(regexp_replace(dated, '[\x00\r]', '', 'g'), width), ''), '__NULL__'), '\N') AS moment,
           moment IS NULL OR coalesce(moment >= '0001' AND regexp_matches(moment, '^[0-9]{4}-')
                                      AND left(try_cast(moment AS TIMESTAMP)::TEXT, width) = moment, false) AS is_loaded,
           nulls + len(texts) - len(stored) + (width IS NOT NULL AND moment IS NULL)::INT AS null_values
    FROM source
)
SELECT table_name, count(is_loaded) AS source_rows, count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (NOT is_loaded) AS quarantined_rows,
       coalesce(sum(null_values) FILTER (is_loaded), 0)::BIGINT AS null_values,
       coalesce(sum(list_sum([strlen(text) FOR text IN stored])) FILTER (is_loaded), 0)::BIGINT AS text_bytes
FROM unnest(['contract_items', 'end_users', 'extract_control', 'integrated_sales', 'sales_contracts']) AS names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
