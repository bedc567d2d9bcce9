WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM json_records
), txt AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived, try(decode(value)) AS text
  FROM recs WHERE value IS NOT NULL
), m AS (
  SELECT "partition", "offset", arrived, text AS j FROM txt
  WHERE json_valid(text) AND json_type(text) = 'OBJECT'
)
, t AS (
  SELECT json_extract_string(j, '$.loc.wh') AS warehouse,
         unnest(list_distinct(json_extract_string(j, '$.tags[*]'))) AS tag
  FROM m WHERE json_type(j, '$.tags') = 'ARRAY')
SELECT warehouse, tag, count(*) AS messages FROM t WHERE tag IS NOT NULL GROUP BY ALL
