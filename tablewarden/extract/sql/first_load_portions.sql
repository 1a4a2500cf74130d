-- With all rows lined up by key, each key goes to that of 32 shares in which the middle of its rows lies.
WITH keys AS (
    SELECT contract_id, id, count(*) AS source_rows, count(DISTINCT items) AS row_count,
           sum(count(*)) OVER (ORDER BY contract_id NULLS FIRST, id) AS rows_so_far, sum(count(*)) OVER () AS total
    FROM contract_items AS items
    GROUP BY contract_id, id
), portions AS (
    SELECT row_number() OVER (ORDER BY min(rows_so_far)) AS portion_no,
           sum(source_rows) AS source_rows, sum(row_count) AS row_count,
           first(contract_id ORDER BY rows_so_far) AS first_contract_id, first(id ORDER BY rows_so_far) AS first_id,
           last(contract_id ORDER BY rows_so_far) AS last_contract_id, last(id ORDER BY rows_so_far) AS last_id
    FROM keys
    GROUP BY (2 * rows_so_far - keys.source_rows) * 32 // (2 * total)
)
SELECT * REPLACE (
    portion_no::INT AS portion_no, coalesce(source_rows, 0)::BIGINT AS source_rows,
    coalesce(row_count, 0)::BIGINT AS row_count)
FROM generate_series(1, 32) AS numbers(portion_no) LEFT JOIN portions USING (portion_no)
