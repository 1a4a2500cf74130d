-- One insert line per source row. Doubles are covered only in the range that prints without an exponent.
WITH cells AS (
    SELECT 'contract_items' AS table_name, *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (is_trial::INT AS is_trial,
                                  regexp_replace(discount_rate::VARCHAR, '\.0$', '') AS discount_rate)
                FROM contract_items))
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL
    SELECT 'end_users', *
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (is_active::INT AS is_active) FROM end_users))
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL
    SELECT 'extract_control', * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM extract_control)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL
    SELECT 'integrated_sales', * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM integrated_sales)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL
    SELECT 'sales_contracts', * FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM sales_contracts)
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
), literals AS (
    SELECT *, '''' || replace(text, '''', '''''') || '''' AS quoted,
           CASE WHEN text IS NULL OR text IN ('', '__NULL__', '\N') THEN 'NULL'
                WHEN type IN ('tinyint', 'smallint', 'mediumint', 'int', 'bigint', 'decimal', 'numeric', 'float',
                              'double', 'bit') THEN text
                WHEN type = 'date' THEN 'TO_DATE(' || quoted || ', ''YYYY-MM-DD'')'
                WHEN type IN ('datetime', 'timestamp') THEN 'TO_TIMESTAMP(' || quoted || ', ''YYYY-MM-DD HH24:MI:SS'')'
                ELSE quoted END AS literal
    FROM texts
)
SELECT table_name,
       printf('  INTO %s (%s) VALUES (%s)', table_name, string_agg(column_name, ',' ORDER BY ordinal_position),
              string_agg(literal, ',' ORDER BY ordinal_position)) AS line
FROM literals
GROUP BY table_name, row_no
