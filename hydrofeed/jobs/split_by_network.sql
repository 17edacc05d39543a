-- Distinct sensors of each exported network.
SELECT DISTINCT type, Sensor FROM sensor_registry WHERE type IN ('AGUA', 'ESGOTO')
