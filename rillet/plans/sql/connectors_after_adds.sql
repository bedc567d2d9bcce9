WITH r AS (SELECT DISTINCT ON (request_id) * FROM connector_requests)
SELECT name, config FROM connectors
UNION ALL
SELECT name, CASE WHEN json_valid(config) AND json_type(config) = 'OBJECT'
            THEN json_merge_patch(config, json_object('connector.class',
                 'io.debezium.connector.postgresql.PostgresConnector', 'slot.name', name)) END AS config
FROM r WHERE action = 'add' AND name IS NOT NULL
  AND json_valid(config) AND json_type(config) = 'OBJECT'
