WITH r AS (SELECT DISTINCT ON (request_id) * FROM connector_requests),
u AS (
  SELECT name, arg_max(config, (requested_at, request_id)) AS config FROM r
  WHERE action = 'update' AND name IS NOT NULL AND json_valid(config) AND json_type(config) = 'OBJECT'
  GROUP BY name)
SELECT c.name, CASE WHEN u.name IS NOT NULL THEN CASE WHEN json_valid(u.config) AND json_type(u.config) = 'OBJECT'
            THEN json_merge_patch(u.config, json_object('connector.class',
                 'io.debezium.connector.postgresql.PostgresConnector', 'slot.name', u.name)) END
                    ELSE c.config END AS config
FROM connectors c LEFT JOIN u ON c.name = u.name
