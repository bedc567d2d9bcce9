SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM change_records
