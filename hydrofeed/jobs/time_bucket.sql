-- Every reading with its 7-minute bucket counted from Monday 2000-01-03.
SELECT *, time_bucket(INTERVAL '7 minutes', measure_datetime, TIMESTAMP '2000-01-03 00:00:00') AS bucket
FROM measure_raw
