-- Readings of points configured on the equipment the registry files sensors under.
WITH chosen AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(Subnet, '^SUB_(\d+)$', 1) AS BIGINT) AS id
    FROM sensor_registry WHERE regexp_matches(Subnet, '^SUB_(\d+)$')
)
SELECT m.* FROM measure_raw m
WHERE m.pointconfig_id IN (
    SELECT p.id FROM pointconfig p WHERE p.equipmentinstallation_id IN (SELECT id FROM chosen))
