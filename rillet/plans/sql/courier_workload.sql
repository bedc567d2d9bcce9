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
, last AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, id
                               ORDER BY lsn DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM keyed WHERE table_name IN ('shipments', 'couriers')),
cur AS (SELECT * FROM last WHERE rn = 1 AND op <> 'd'),
ships AS (SELECT CAST(json_extract(after, '$.courier_id') AS BIGINT) AS courier_id,
                 json_extract_string(after, '$.status') AS status
          FROM cur WHERE table_name = 'shipments'),
names AS (SELECT CAST(json_extract(after, '$.id') AS BIGINT) AS courier_id,
                 json_extract_string(after, '$.name') AS courier_name
          FROM cur WHERE table_name = 'couriers')
SELECT s.courier_id, s.status, count(*) AS shipments, any_value(n.courier_name) AS courier_name
FROM ships s LEFT JOIN names n ON s.courier_id = n.courier_id
WHERE s.courier_id IS NOT NULL GROUP BY s.courier_id, s.status
