-- Readings with their point and existing equipment.
SELECT m.*, p.name AS point_name, p.equipmentinstallation_id, e.name AS equipment_name
FROM measure_raw m
JOIN pointconfig p ON p.id = m.pointconfig_id
JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
