-- Customers in key order as statements of 500 insert lines.
WITH scrubbed AS (
    SELECT user_seq, is_active, (row_number() OVER (ORDER BY user_seq) - 1) // 500 + 1 AS batch_no,
           regexp_replace(regexp_replace(COLUMNS(* EXCLUDE (user_seq, is_active))::VARCHAR, '[\x00\r]', '', 'g'),
                          '[\n\t]', ' ', 'g')
    FROM end_users
), quoted AS (
    SELECT user_seq, is_active, batch_no,
           [if(text IN ('', '__NULL__', '\N'), NULL, '''' || replace(text, '''', '''''') || '''')
            FOR text IN [company_name, email, channel_code, left(call_time, 8), left(last_login, 19), settings_json,
                         left(created_at, 19)]] AS texts
    FROM scrubbed
), lines AS (
    SELECT user_seq, batch_no,
           '  INTO end_users (user_seq,company_name,email,channel_code,is_active,call_time,last_login,settings_json,'
           || 'created_at) VALUES ('
           || array_to_string([coalesce(literal, 'NULL') FOR literal IN [
                  user_seq::VARCHAR, texts[1], texts[2], texts[3], is_active::INT::VARCHAR, texts[4],
                  'TO_TIMESTAMP(' || texts[5] || ', ''YYYY-MM-DD HH24:MI:SS'')', texts[6],
                  'TO_TIMESTAMP(' || texts[7] || ', ''YYYY-MM-DD HH24:MI:SS'')']], ',')
           || ')' || chr(10) AS line
    FROM quoted
)
SELECT batch_no, count(*) AS row_count, min(user_seq) AS first_key, max(user_seq) AS last_key,
       'INSERT ALL' || chr(10) || string_agg(line, '' ORDER BY user_seq) || 'SELECT 1 FROM DUAL;' || chr(10) || chr(10)
           AS statement_text
FROM lines
GROUP BY batch_no
