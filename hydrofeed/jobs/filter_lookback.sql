-- Readings of the two hours before the run instant; the start is cut to whole seconds.
SELECT * FROM measure_raw
WHERE measure_datetime BETWEEN TIMESTAMP '2024-02-20 12:37:12' AND TIMESTAMP '2024-02-20 14:37:12.345678'
