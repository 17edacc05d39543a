-- Configured points reporting in the export window that no network exports.
WITH targets AS (
    SELECT DISTINCT type, TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id
    FROM sensor_registry WHERE type IN ('AGUA', 'ESGOTO')
)
SELECT p.id AS point_id, p.name AS point_name, count(*) AS readings, max(m.measure_datetime) AS last_ts
FROM pointconfig p JOIN measure_raw m ON m.pointconfig_id = p.id
WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
  AND p.id NOT IN (SELECT point_id FROM targets WHERE point_id IS NOT NULL)
GROUP BY p.id, p.name
