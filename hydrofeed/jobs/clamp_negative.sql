-- Every reading with negatives counted as zero.
SELECT m.pointconfig_id, m.measure_datetime, CASE WHEN m.calculated_measure < 0 THEN 0.0 ELSE m.calculated_measure END AS calculated_measure, m.received_at
FROM measure_raw m
