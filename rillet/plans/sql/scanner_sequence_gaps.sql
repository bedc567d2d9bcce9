WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM json_records
), txt AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived, try(decode(value)) AS text
  FROM recs WHERE value IS NOT NULL
), m AS (
  SELECT "partition", "offset", arrived, text AS j FROM txt
  WHERE json_valid(text) AND json_type(text) = 'OBJECT'
)
, s AS (
  SELECT DISTINCT json_extract_string(j, '$.device') AS device, CAST(json_extract(j, '$.seq') AS BIGINT) AS seq
  FROM m WHERE json_type(j, '$.seq') IN ('UBIGINT', 'BIGINT')),
n AS (SELECT *, lead(seq) OVER (PARTITION BY device ORDER BY seq) AS nxt FROM s WHERE device IS NOT NULL)
SELECT device, seq + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq - 1 AS missing
FROM n WHERE nxt > seq + 1
