-- Repeated ids with their numbers of different rows before and after cleansing.
WITH versions AS (
    SELECT 'contract_items' AS table_name, id, [ends_on, memo] AS texts,
           row(contract_id, product_id, quantity, unit_price, discount_rate, is_trial, starts_on, created_at,
               updated_at)::VARCHAR AS others
    FROM contract_items
    UNION ALL
    SELECT 'sales_contracts', id, [contract_no, issue_date, currency, contract_status, remark],
           row(user_seq, amount, created_at)::VARCHAR
    FROM sales_contracts
), stripped AS (
    SELECT *, [regexp_replace(text, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') FOR text IN texts]
                  AS stripped_texts
    FROM versions
), cleansed AS (
    SELECT *, [if(lower(text) IN ('null', 'none', 'nan', '0000-00-00', '0000-00-00 00:00:00', '00000000'), NULL, text)
               FOR text IN stripped_texts] AS clean_texts
    FROM stripped
)
SELECT table_name, id, count(*) AS row_count, count(DISTINCT (others, texts)) AS raw_versions,
       count(DISTINCT (others, clean_texts)) AS clean_versions,
       CASE WHEN raw_versions = 1 THEN 'exact_copies' WHEN clean_versions = 1 THEN 'spelling_only'
            ELSE 'conflict' END AS kind
FROM cleansed
GROUP BY table_name, id
HAVING count(*) > 1
