-- The customers created since one day before 2026-07-02 05:00, cleansed, with empty text as null.
WITH cleansed AS (
    SELECT * EXCLUDE (company_name, email, channel_code, call_time, last_login, settings_json),
           nullif(regexp_replace(
               regexp_replace(
                   COLUMNS(['company_name', 'email', 'channel_code', 'call_time', 'last_login', 'settings_json']),
                   '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'),
               '(?i)^(null|none|nan|0000-00-00|0000-00-00 00:00:00|00000000)$', ''), '')
    FROM (
        SELECT * FROM end_users WHERE created_at >= TIMESTAMP '2026-07-01 05:00:00'
    )
)
SELECT user_seq, company_name, email, channel_code, is_active, call_time, last_login, settings_json, created_at
FROM cleansed
