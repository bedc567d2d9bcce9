WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
)
SELECT 'depot.mirror' AS topic, key, value FROM recs
