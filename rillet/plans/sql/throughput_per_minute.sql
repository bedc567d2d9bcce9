WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) AS minute,
       count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM recs GROUP BY ALL
