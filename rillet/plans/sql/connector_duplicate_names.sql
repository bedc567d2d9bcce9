SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm_name, count(*) AS rows,
       count(DISTINCT name) AS variants
FROM connectors GROUP BY ALL HAVING count(*) >= 2
