-- Customers with their text stripped, and null words and zero dates as null. Empty text stays.
WITH stripped AS (
    SELECT user_seq, is_active, created_at,
           regexp_replace(COLUMNS(* EXCLUDE (user_seq, is_active, created_at)),
                          '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')
    FROM end_users
), cleansed AS (
    SELECT user_seq, is_active, created_at,
           CASE WHEN lower(COLUMNS(* EXCLUDE (user_seq, is_active, created_at)))
                     NOT IN ('null', 'none', 'nan', '0000-00-00', '0000-00-00 00:00:00', '00000000')
                THEN COLUMNS(* EXCLUDE (user_seq, is_active, created_at)) END
    FROM stripped
)
SELECT user_seq, company_name, email, channel_code, is_active, call_time, last_login, settings_json, created_at
FROM cleansed
