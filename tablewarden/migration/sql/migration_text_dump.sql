-- One tab-separated line per licence line. Doubles are covered only in the range that prints without an exponent.
WITH cells AS (
    SELECT 'contract_items' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (is_trial::INT AS is_trial,
                                  regexp_replace(discount_rate::VARCHAR, '\.0$', '') AS discount_rate)
                FROM contract_items))
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE (row_no)))
), texts AS (
    SELECT *, lower(data_type) AS type,
           regexp_replace(regexp_replace(raw, '[\x00\r]', '', 'g'), '[\n\t]', ' ', 'g') AS scrubbed,
           CASE WHEN type = 'date' THEN left(scrubbed, 10)
                WHEN type IN ('datetime', 'timestamp') THEN left(scrubbed, 19)
                WHEN type = 'time' THEN left(scrubbed, 8)
                ELSE scrubbed END AS text
    FROM cells JOIN column_catalog USING (table_name, column_name)
    WHERE table_schema = 'salesdb'
)
SELECT (any_value(raw) FILTER (column_name = 'id'))::BIGINT AS id,
       string_agg(coalesce(text, '__NULL__'), chr(9) ORDER BY ordinal_position) AS line
FROM texts
GROUP BY row_no
