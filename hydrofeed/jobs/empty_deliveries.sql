-- Expected backfill deliveries (three chunks times two networks) that had no rows.
WITH feed AS (
WITH targets AS (
    SELECT DISTINCT r.type, TRY_CAST(replace(r.Sensor, 'SEN_', '') AS BIGINT) AS point_id
    FROM sensor_registry r
    WHERE r.type IN ('AGUA', 'ESGOTO')
), equipped AS (
    SELECT p.id AS point_id
    FROM pointconfig p JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
), clamped AS (
    SELECT m.pointconfig_id AS point_id,
           CASE WHEN m.measure_datetime < TIMESTAMP '2024-01-31 00:00:00' THEN 0
                WHEN m.measure_datetime < TIMESTAMP '2024-03-01 00:00:00' THEN 1
                ELSE 2 END AS chunk,
           time_bucket(INTERVAL '2 minutes', m.measure_datetime, TIMESTAMP '2000-01-03 00:00:00') AS bucket,
           CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END AS v
    FROM measure_raw m JOIN equipped q ON q.point_id = m.pointconfig_id
    WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
), stats AS (
    SELECT point_id, chunk, bucket, count(v) AS n, sum(CAST(v AS DECIMAL(24, 6))) AS total
    FROM clamped GROUP BY point_id, chunk, bucket
)
SELECT s.chunk, t.type, 'SEN_' || CAST(s.point_id AS VARCHAR) AS name, s.bucket AS "timestamp",
       CASE WHEN s.n = 0 THEN NULL ELSE CAST(s.total AS DOUBLE) / CAST(s.n AS DOUBLE) END AS "Value"
FROM stats s JOIN targets t ON t.point_id = s.point_id
), expected(chunk, type) AS (
    VALUES (0, 'AGUA'), (0, 'ESGOTO'), (1, 'AGUA'), (1, 'ESGOTO'), (2, 'AGUA'), (2, 'ESGOTO')
)
SELECT e.chunk, e.type FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.chunk = e.chunk AND f.type = e.type)
