SELECT json_object('name', name) AS key,
       json_object('payload', json_object('before', NULL,
                                          'after', json_object('name', name, 'config', config),
                                          'op', 'r', 'source', json_object('table', 'connectors'))) AS value
FROM connectors
