-- The registry as stored.
SELECT type, Subnet, Sensor FROM sensor_registry
