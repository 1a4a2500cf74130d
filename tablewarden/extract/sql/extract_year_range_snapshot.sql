-- The distinct sales contracts whose issue date sorts into 2026, cleansed, with empty text as null.
WITH cleansed AS (
    SELECT * EXCLUDE (contract_no, issue_date, currency, contract_status, remark),
           nullif(regexp_replace(
               regexp_replace(
                   COLUMNS(['contract_no', 'issue_date', 'currency', 'contract_status', 'remark']),
                   '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'),
               '(?i)^(null|none|nan|0000-00-00|0000-00-00 00:00:00|00000000)$', ''), '')
    FROM (
        SELECT DISTINCT * FROM sales_contracts WHERE issue_date >= '20260101' AND issue_date < '20270101'
    )
)
SELECT id, contract_no, user_seq, issue_date, currency, amount, contract_status, remark, created_at
FROM cleansed
