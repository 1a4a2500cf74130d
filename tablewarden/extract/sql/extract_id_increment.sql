-- The distinct licence lines above the mark, cleansed, with empty text as null.
WITH cleansed AS (
    SELECT * EXCLUDE (ends_on, memo),
           nullif(regexp_replace(
               regexp_replace(
                   COLUMNS(['ends_on', 'memo']),
                   '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'),
               '(?i)^(null|none|nan|0000-00-00|0000-00-00 00:00:00|00000000)$', ''), '')
    FROM (
        SELECT DISTINCT * FROM contract_items
        WHERE id > (SELECT coalesce(max(last_id), 0) FROM extract_control WHERE table_name = 'contract_items')
    )
)
SELECT id, contract_id, product_id, quantity, unit_price, discount_rate, is_trial, starts_on, ends_on, memo,
       created_at, updated_at
FROM cleansed
