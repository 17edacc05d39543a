-- Points filed under more than one network or subnet.
WITH resolved AS (
    SELECT TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id, type, Subnet FROM sensor_registry
), grouped AS (
    SELECT point_id, count(*) AS rows,
           list_sort(list_distinct(list(type) FILTER (WHERE type IS NOT NULL))) AS types,
           list_sort(list_distinct(list(Subnet) FILTER (WHERE Subnet IS NOT NULL))) AS subnets
    FROM resolved WHERE point_id IS NOT NULL GROUP BY point_id
)
SELECT * FROM grouped WHERE len(types) > 1 OR len(subnets) > 1
