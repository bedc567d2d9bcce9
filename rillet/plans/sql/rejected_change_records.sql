WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
), txt AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS text FROM recs WHERE value IS NOT NULL
), c AS (
  SELECT *, json_valid(text) AS ok,
         CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM txt
)
SELECT topic, "partition", "offset",
       CASE WHEN text = '' THEN 'empty' WHEN NOT ok THEN 'malformed' ELSE 'not_envelope' END AS reason,
       text AS raw
FROM c
WHERE NOT (j IS NOT NULL
           AND coalesce(json_type(j, '$.payload.source.table') = 'VARCHAR', false)
           AND coalesce(json_extract_string(j, '$.payload.op') IN ('c', 'u', 'd', 'r'), false))
