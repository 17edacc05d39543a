-- Readings with their configured point.
SELECT m.*, p.name AS point_name, p.equipmentinstallation_id
FROM measure_raw m JOIN pointconfig p ON p.id = m.pointconfig_id
