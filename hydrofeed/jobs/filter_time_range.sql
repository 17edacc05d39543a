-- Readings of the export window, both ends included.
SELECT * FROM measure_raw m WHERE m.measure_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-16 00:00:00'
