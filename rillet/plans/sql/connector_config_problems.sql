WITH c AS (
  SELECT name, config, json_valid(config) AND json_type(config) = 'OBJECT' AS obj FROM connectors
), required(setting) AS (
  VALUES ('database.hostname'), ('database.port'), ('database.user'), ('database.password'),
         ('database.dbname')
)
SELECT name, 'null_config' AS problem, CAST(NULL AS VARCHAR) AS setting FROM c WHERE config IS NULL
UNION ALL
SELECT name, 'unparsable', NULL FROM c WHERE config IS NOT NULL AND NOT obj
UNION ALL
SELECT c.name, 'missing', r.setting FROM c, required r
WHERE c.obj AND NOT list_contains(json_keys(c.config), r.setting)
UNION ALL
SELECT name, 'not_string', setting FROM (
  SELECT name, config, unnest(json_keys(config)) AS setting FROM c WHERE obj)
WHERE json_type(config, '$."' || setting || '"') NOT IN ('VARCHAR', 'OBJECT')
