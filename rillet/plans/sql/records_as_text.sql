SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       decode(key) AS key, decode(value) AS value
FROM change_records
