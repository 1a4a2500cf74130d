-- All distinct revenue rows, cleansed, with empty text as null.
WITH cleansed AS (
    SELECT * EXCLUDE (channel_code, currency, closed_on, note),
           nullif(regexp_replace(
               regexp_replace(
                   COLUMNS(['channel_code', 'currency', 'closed_on', 'note']),
                   '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'),
               '(?i)^(null|none|nan|0000-00-00|0000-00-00 00:00:00|00000000)$', ''), '')
    FROM (
        SELECT DISTINCT * FROM integrated_sales
    )
)
SELECT user_seq, product_id, sales_year, sales_month, channel_code, currency, amount, closed_on, note
FROM cleansed
