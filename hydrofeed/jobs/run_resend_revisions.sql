-- Buckets whose value changed between the runs that sent them.
WITH targets AS (
    SELECT DISTINCT r.type, TRY_CAST(replace(r.Sensor, 'SEN_', '') AS BIGINT) AS point_id
    FROM sensor_registry r
    WHERE r.type IN ('AGUA', 'ESGOTO')
), equipped AS (
    SELECT p.id AS point_id
    FROM pointconfig p JOIN equipmentinstallation e ON e.id = p.equipmentinstallation_id
), runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-16 00:00:00', INTERVAL 30 MINUTE)) AS run_ts
), seen AS (
    SELECT r.run_ts, m.pointconfig_id AS point_id,
           time_bucket(INTERVAL '2 minutes', m.measure_datetime, TIMESTAMP '2000-01-03 00:00:00') AS bucket,
           CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END AS v
    FROM measure_raw m
    JOIN equipped q ON q.point_id = m.pointconfig_id
    JOIN runs r ON m.received_at <= r.run_ts
               AND m.measure_datetime BETWEEN r.run_ts - INTERVAL 2 HOUR AND r.run_ts
), stats AS (
    SELECT run_ts, point_id, bucket, count(v) AS n, sum(CAST(v AS DECIMAL(24, 6))) AS total
    FROM seen GROUP BY run_ts, point_id, bucket
), replayed AS (
    SELECT s.run_ts, t.type, 'SEN_' || CAST(s.point_id AS VARCHAR) AS name, s.bucket AS "timestamp",
           CASE WHEN s.n = 0 THEN NULL ELSE CAST(s.total AS DOUBLE) / CAST(s.n AS DOUBLE) END AS "Value"
    FROM stats s JOIN targets t ON t.point_id = s.point_id
), ranked AS (
    SELECT *,
           count(*) OVER k AS runs,
           count("Value") OVER k AS valued,
           min("Value") OVER k AS lo,
           max("Value") OVER k AS hi,
           min(run_ts) OVER k AS first_run_ts,
           max(run_ts) OVER k AS last_run_ts
    FROM replayed
    WINDOW k AS (PARTITION BY type, name, "timestamp")
)
SELECT f.type, f.name, f."timestamp", f.runs, f.first_run_ts, f.last_run_ts,
       f."Value" AS first_value, l."Value" AS last_value
FROM ranked f
JOIN ranked l ON l.type = f.type AND l.name = f.name AND l."timestamp" = f."timestamp" AND l.run_ts = f.last_run_ts
WHERE f.run_ts = f.first_run_ts AND f.runs >= 2
  AND ((f.valued > 0 AND f.valued < f.runs) OR (f.hi - f.lo) > 1e-9 * abs(f.hi))
