-- Every text value counted under the first cleansing outcome that applies to it.
WITH cells AS (
    SELECT 'contract_items' AS table_name, column_name, raw
    FROM contract_items UNPIVOT INCLUDE NULLS (raw FOR column_name IN (ends_on, memo))
    UNION ALL
    SELECT 'end_users', column_name, raw
    FROM end_users UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (company_name, email, channel_code, call_time, last_login, settings_json))
    UNION ALL
    SELECT 'integrated_sales', column_name, raw
    FROM integrated_sales UNPIVOT INCLUDE NULLS (raw FOR column_name IN (channel_code, currency, closed_on, note))
    UNION ALL
    SELECT 'sales_contracts', column_name, raw
    FROM sales_contracts UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (contract_no, issue_date, currency, contract_status, remark))
), outcomes AS (
    SELECT table_name, column_name,
           regexp_replace(raw, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS text,
           CASE WHEN raw IS NULL THEN 'already_null'
                WHEN lower(text) IN ('null', 'none', 'nan') THEN 'null_words'
                WHEN text IN ('0000-00-00', '0000-00-00 00:00:00', '00000000') THEN 'zero_dates'
                WHEN text = '' THEN 'blank'
                WHEN text <> raw THEN 'trimmed'
                ELSE 'unchanged' END AS outcome
    FROM cells
)
SELECT table_name, column_name, count(outcome) AS row_count,
       count(*) FILTER (outcome = 'already_null') AS already_null,
       count(*) FILTER (outcome = 'null_words') AS null_words,
       count(*) FILTER (outcome = 'zero_dates') AS zero_dates,
       count(*) FILTER (outcome = 'blank') AS blank,
       count(*) FILTER (outcome = 'trimmed') AS trimmed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged
FROM information_schema.columns LEFT JOIN outcomes USING (table_name, column_name)
WHERE table_name IN ('contract_items', 'end_users', 'integrated_sales', 'sales_contracts') AND data_type = 'VARCHAR'
GROUP BY ALL
