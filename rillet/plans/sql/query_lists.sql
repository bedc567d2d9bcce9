WITH first AS (
  SELECT table_name, query_text, arg_min(query_id, (registered_at, query_id)) AS query_id,
         min((registered_at, query_id)) AS o
  FROM query_registry GROUP BY ALL)
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY o) AS INTEGER) AS position,
       query_id, query_text
FROM first
