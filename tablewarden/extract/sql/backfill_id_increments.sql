-- The distinct licence lines in the id range that was committed last for each day.
WITH days AS (
    SELECT logical_date, coalesce(from_id, 0) AS from_id, last_id FROM extract_commits
    WHERE table_name = 'contract_items'
    QUALIFY commit_no = max(commit_no) OVER (PARTITION BY logical_date)
), items AS (
    SELECT id, lower(regexp_replace(coalesce(memo, ''), '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'))
               IN ('', 'null', 'none', 'nan', '0000-00-00', '0000-00-00 00:00:00', '00000000') AS lacks_memo
    FROM (SELECT DISTINCT * FROM contract_items)
)
SELECT logical_date, from_id, last_id, strftime(logical_date, '%Y/%m/%d/contract_items.csv') AS path,
       count(id) AS row_count, min(id) AS min_id, max(id) AS max_id, count(*) FILTER (lacks_memo) AS null_memos
FROM days LEFT JOIN items ON id > from_id AND id <= last_id
GROUP BY logical_date, from_id, last_id
