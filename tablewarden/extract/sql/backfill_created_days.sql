-- Customers by the day, from 05:00 to 05:00, on which they were created.
WITH days AS (
    SELECT day::DATE AS logical_date
    FROM generate_series(DATE '2026-02-01', DATE '2026-07-01', INTERVAL 1 DAY) AS series(day)
), users AS (
    SELECT user_seq, (created_at - INTERVAL 5 HOUR)::DATE AS logical_date,
           lower(regexp_replace(coalesce(email, ''), '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'))
               IN ('', 'null', 'none', 'nan', '0000-00-00', '0000-00-00 00:00:00', '00000000') AS lacks_email
    FROM end_users
)
SELECT logical_date, strftime(logical_date, '%Y/%m/%d/end_users.csv') AS path, count(user_seq) AS row_count,
       min(user_seq) AS min_user_seq, max(user_seq) AS max_user_seq, count(*) FILTER (lacks_email) AS null_emails
FROM days LEFT JOIN users USING (logical_date)
GROUP BY logical_date
