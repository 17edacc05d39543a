-- Every reading exactly once.
SELECT * FROM measure_raw
