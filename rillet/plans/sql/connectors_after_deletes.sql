SELECT name, config FROM connectors
WHERE name NOT IN (SELECT DISTINCT name FROM connector_requests
                   WHERE action = 'delete' AND name IS NOT NULL)
