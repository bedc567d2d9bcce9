WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records WHERE key IS NOT NULL
), last AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM recs)
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM last WHERE rn = 1 AND value IS NOT NULL
