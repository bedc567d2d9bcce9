SELECT name, CASE WHEN json_valid(config) AND json_type(config) = 'OBJECT'
            THEN json_merge_patch(config, json_object('connector.class',
                 'io.debezium.connector.postgresql.PostgresConnector', 'slot.name', name)) END AS config
FROM connectors
