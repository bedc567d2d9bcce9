WITH e AS (
  SELECT name, config, unnest(json_keys(config)) AS setting FROM connectors
  WHERE json_valid(config) AND json_type(config) = 'OBJECT')
SELECT name, setting,
       CASE WHEN json_type(config, '$."' || setting || '"') = 'VARCHAR'
            THEN json_extract_string(config, '$."' || setting || '"')
            WHEN json_type(config, '$."' || setting || '"') = 'NULL' THEN NULL
            ELSE CAST(json_extract(config, '$."' || setting || '"') AS VARCHAR) END AS value
FROM e
