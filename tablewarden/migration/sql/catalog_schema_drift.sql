-- Columns that are missing on a server, or differ in type or position.
SELECT table_schema, table_name, column_name, any_value(servers) AS servers_with_table,
       count(DISTINCT instance) AS servers_with_column, list_sort(list(DISTINCT lower(data_type))) AS data_types,
       min(ordinal_position) AS min_position, max(ordinal_position) AS max_position
FROM (SELECT *, count(DISTINCT instance) OVER (PARTITION BY table_schema, table_name) AS servers FROM column_catalog)
GROUP BY table_schema, table_name, column_name
HAVING servers_with_column < servers_with_table OR len(data_types) > 1 OR min_position < max_position
