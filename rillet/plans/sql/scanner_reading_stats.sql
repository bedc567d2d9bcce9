WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM json_records
), txt AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived, try(decode(value)) AS text
  FROM recs WHERE value IS NOT NULL
), m AS (
  SELECT "partition", "offset", arrived, text AS j FROM txt
  WHERE json_valid(text) AND json_type(text) = 'OBJECT'
)
, r AS (
  SELECT json_extract_string(j, '$.device') AS device,
         CASE WHEN json_type(j, '$.reading') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.reading') AS DOUBLE) END AS reading
  FROM m)
SELECT device, count(reading) AS readings, count(*) - count(reading) AS skipped,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS avg_reading
FROM r GROUP BY ALL
