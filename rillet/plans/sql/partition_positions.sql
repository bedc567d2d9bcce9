SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records,
       count(*) AS deliveries, max(timezone('UTC', "timestamp")) AS last_arrival
FROM change_records GROUP BY ALL
