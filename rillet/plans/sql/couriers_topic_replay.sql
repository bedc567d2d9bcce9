SELECT DISTINCT ON ("partition", "offset") key, value, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM change_records WHERE topic = 'depot.public.couriers'
