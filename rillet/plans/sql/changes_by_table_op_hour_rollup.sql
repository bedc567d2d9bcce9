WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
), txt AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, key,
         try(decode(value)) AS text
  FROM recs WHERE value IS NOT NULL
), obj AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM txt
), ch AS (
  SELECT topic, "partition", "offset", ts, key,
         json_extract_string(j, '$.payload.source.table') AS table_name,
         json_extract_string(j, '$.payload.op') AS op,
         CAST(json_extract(j, '$.payload.source.lsn') AS BIGINT) AS lsn,
         CAST(json_extract(j, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms,
         json_extract(j, '$.payload.after') AS after,
         json_extract(j, '$.payload.before') AS before
  FROM obj
  WHERE j IS NOT NULL
    AND json_type(j, '$.payload.source.table') = 'VARCHAR'
    AND json_extract_string(j, '$.payload.op') IN ('c', 'u', 'd', 'r')
), keyed AS (
  SELECT *, CAST(CASE WHEN op = 'd' THEN json_extract(before, '$.id')
                      ELSE json_extract(after, '$.id') END AS BIGINT) AS id
  FROM ch
)
SELECT table_name, op, date_trunc('hour', ts) AS hour, 0 AS level, count(*) AS n FROM ch GROUP BY ALL
UNION ALL SELECT table_name, NULL, NULL, 1, count(*) FROM ch GROUP BY ALL
UNION ALL SELECT NULL, NULL, NULL, 2, count(*) FROM ch
