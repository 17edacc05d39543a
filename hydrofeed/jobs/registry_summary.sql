-- Size of each network's sensor list.
WITH networks(type) AS (VALUES ('AGUA'), ('ESGOTO')),
counts AS (
    SELECT type, count(*) AS rows, count(DISTINCT Sensor) AS sensors,
           count(DISTINCT TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT)) AS points,
           count(DISTINCT Subnet) AS subnets
    FROM sensor_registry WHERE type IN ('AGUA', 'ESGOTO') GROUP BY type
)
SELECT n.type, coalesce(c.rows, 0) AS rows, coalesce(c.sensors, 0) AS sensors,
       coalesce(c.points, 0) AS points, coalesce(c.subnets, 0) AS subnets
FROM networks n LEFT JOIN counts c ON c.type = n.type
