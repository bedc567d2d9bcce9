SELECT 'ops.connector-listing' AS topic, CAST(NULL AS BLOB) AS key,
       json_object('name', name, 'state', state, 'worker_id', worker_id,
                   'tasks_running', tasks_running,
                   'listed_at', strftime(timezone('UTC', listed_at), '%Y-%m-%dT%H:%M:%S.%fZ')) AS value
FROM running_connectors
