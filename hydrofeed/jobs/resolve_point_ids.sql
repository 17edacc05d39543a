-- Every registry row with the point id its tag names.
SELECT type, Subnet, Sensor, TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id FROM sensor_registry
