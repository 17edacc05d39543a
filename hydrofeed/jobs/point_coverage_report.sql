-- Coverage since 2022 of points on the equipment the registry files sensors under.
WITH chosen AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(Subnet, '^SUB_(\d+)$', 1) AS BIGINT) AS id
    FROM sensor_registry WHERE regexp_matches(Subnet, '^SUB_(\d+)$')
)
SELECT e.id AS equipment_id, e.name AS equipment_name, p.id AS point_id, p.name AS point_name,
       min(m.measure_datetime) AS first_ts, max(m.measure_datetime) AS last_ts
FROM measure_raw m
JOIN pointconfig p ON p.id = m.pointconfig_id
JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
WHERE m.measure_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
  AND e.id IN (SELECT id FROM chosen)
GROUP BY 1, 2, 3, 4
ORDER BY point_name NULLS LAST, point_id, equipment_id
