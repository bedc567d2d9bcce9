SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value,
       timezone('UTC', "timestamp") AS "timestamp"
FROM change_records
