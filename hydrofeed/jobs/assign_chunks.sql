-- Readings of the export window with their gapless 30-day chunk (75 days: three chunks).
SELECT m.*,
       CASE WHEN m.measure_datetime < TIMESTAMP '2024-01-31 00:00:00' THEN 0
            WHEN m.measure_datetime < TIMESTAMP '2024-03-01 00:00:00' THEN 1
            ELSE 2 END AS chunk
FROM measure_raw m WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
