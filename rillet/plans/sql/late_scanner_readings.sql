WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM json_records
), txt AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived, try(decode(value)) AS text
  FROM recs WHERE value IS NOT NULL
), m AS (
  SELECT "partition", "offset", arrived, text AS j FROM txt
  WHERE json_valid(text) AND json_type(text) = 'OBJECT'
)
, a AS (
  SELECT "partition", "offset", json_extract_string(j, '$.device') AS device, arrived,
         timezone('UTC', try_cast(json_extract_string(j, '$.at') AS TIMESTAMPTZ)) AS "at"
  FROM m WHERE json_type(j, '$.at') = 'VARCHAR')
SELECT "partition", "offset", device, "at", arrived,
       CAST(floor((epoch_us(arrived) - epoch_us("at")) / 1000000) AS BIGINT) AS delay_s
FROM a WHERE "at" IS NOT NULL AND arrived > "at" + INTERVAL 5 MINUTE
