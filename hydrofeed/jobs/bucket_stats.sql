-- Count and exact clamped total per point and 2-minute bucket.
SELECT m.pointconfig_id AS point_id, e.name AS equipment_name, p.equipmentinstallation_id,
       time_bucket(INTERVAL '2 minutes', m.measure_datetime, TIMESTAMP '2000-01-03 00:00:00') AS bucket,
       count(CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END) AS n,
       CAST(sum(CAST(CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END AS DECIMAL(24, 6))) AS DOUBLE) AS total
FROM measure_raw m
JOIN pointconfig p ON p.id = m.pointconfig_id
JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
GROUP BY 1, 2, 3, 4
