-- Status of every distinct registry tag, readings counted from 2024-03-01.
WITH tags AS (
    SELECT DISTINCT Sensor, TRY_CAST(replace(Sensor, 'SEN_', '') AS BIGINT) AS point_id FROM sensor_registry
), latest AS (
    SELECT pointconfig_id AS point_id, max(measure_datetime) AS last_ts FROM measure_raw GROUP BY 1
)
SELECT t.Sensor, t.point_id,
       CASE WHEN t.point_id IS NULL THEN 'bad_id'
            WHEN t.point_id NOT IN (SELECT id FROM pointconfig) THEN 'unknown'
            WHEN l.last_ts IS NULL OR l.last_ts < TIMESTAMP '2024-03-01 00:00:00' THEN 'silent'
            ELSE 'active' END AS status,
       l.last_ts
FROM tags t LEFT JOIN latest l ON l.point_id = t.point_id
