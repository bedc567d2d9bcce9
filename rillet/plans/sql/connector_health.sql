WITH d AS (SELECT DISTINCT name FROM connectors)
SELECT coalesce(d.name, r.name) AS name, d.name IS NOT NULL AS desired,
       coalesce(r.state, 'MISSING') AS state, r.worker_id, r.tasks_running
FROM d FULL OUTER JOIN running_connectors r ON d.name = r.name
