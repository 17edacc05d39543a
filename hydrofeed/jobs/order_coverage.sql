-- Coverage rows numbered by point name, NULL names last.
WITH coverage AS (
    SELECT e.id AS equipment_id, e.name AS equipment_name, p.id AS point_id, p.name AS point_name,
           min(m.measure_datetime) AS first_ts, max(m.measure_datetime) AS last_ts
    FROM measure_raw m
    JOIN pointconfig p ON p.id = m.pointconfig_id
    JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
    WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
    GROUP BY 1, 2, 3, 4
)
SELECT row_number() OVER (ORDER BY point_name NULLS LAST, point_id, equipment_id) AS position, *
FROM coverage
