SELECT 1 AS phase, 'delete' AS action, name, CAST(NULL AS VARCHAR) AS config FROM running_connectors
UNION ALL
SELECT 2, 'add', name, config FROM connectors
