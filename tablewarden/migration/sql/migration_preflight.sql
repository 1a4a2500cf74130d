-- Values that the target would reject or the conversion would alter, counted per column.
WITH cells AS (
    SELECT 'contract_items' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contract_items) UNPIVOT (raw FOR column_name IN (*))
    UNION ALL
    SELECT 'end_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM end_users) UNPIVOT (raw FOR column_name IN (*))
    UNION ALL
    SELECT 'extract_control', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM extract_control) UNPIVOT (raw FOR column_name IN (*))
    UNION ALL
    SELECT 'integrated_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM integrated_sales) UNPIVOT (raw FOR column_name IN (*))
    UNION ALL
    SELECT 'sales_contracts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_contracts) UNPIVOT (raw FOR column_name IN (*))
), texts AS (
    SELECT table_name, column_name, lower(data_type) AS type, raw,
           regexp_replace(regexp_replace(raw, '[\x00\r]', '', 'g'), '[\n\t]', ' ', 'g') AS text,
           text IN ('', '__NULL__', '\N') AS is_null_text,
           regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(text, 4) <> '0000'
               AND try_cast(left(text, 10) AS DATE) IS NOT NULL AS is_date
    FROM column_catalog LEFT JOIN cells USING (table_name, column_name)
    WHERE table_schema = 'salesdb'
      AND table_name IN ('contract_items', 'end_users', 'extract_control', 'integrated_sales', 'sales_contracts')
)
SELECT table_name, column_name, type AS data_type,
       count(*) FILTER (text <> raw) AS control_chars,
       count(*) FILTER (is_null_text) AS becomes_null,
       count(*) FILTER (strlen(text) > 4000) AS too_long,
       count(*) FILTER (type IN ('date', 'datetime', 'timestamp') AND NOT is_null_text AND NOT is_date)
           AS impossible_dates,
       count(*) FILTER (type IN ('time', 'datetime', 'timestamp') AND contains(raw, '.')) AS fractions_cut
FROM texts
GROUP BY ALL
