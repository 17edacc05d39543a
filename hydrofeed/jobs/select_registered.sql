-- Readings of registered sensors, once per network.
WITH targets AS (
    SELECT DISTINCT type, TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id
    FROM sensor_registry WHERE type IN ('AGUA', 'ESGOTO')
)
SELECT t.type, m.* FROM measure_raw m JOIN targets t ON t.point_id = m.pointconfig_id
