-- Current base tables in name order, with their columns and types in ordinal order.
WITH latest AS (
    SELECT * FROM table_catalog QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY instance)
), column_lists AS (
    SELECT instance, table_schema, table_name,
           list(column_name ORDER BY ordinal_position, column_name) AS column_names,
           list(lower(data_type) ORDER BY ordinal_position, column_name) AS data_types
    FROM column_catalog
    GROUP BY ALL
)
SELECT instance, table_schema, table_name,
       row_number() OVER (PARTITION BY instance, table_schema ORDER BY table_name) AS table_no,
       coalesce(column_names, []) AS column_names, coalesce(data_types, []) AS data_types
FROM latest LEFT JOIN column_lists USING (instance, table_schema, table_name)
WHERE table_type = 'BASE TABLE'
