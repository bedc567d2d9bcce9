SELECT DISTINCT table_name, 'undeclared_table' AS issue FROM query_registry
WHERE table_name NOT IN (SELECT table_name FROM source_columns)
UNION ALL
SELECT DISTINCT table_name, 'no_query' FROM source_columns
WHERE table_name NOT IN (SELECT table_name FROM query_registry)
