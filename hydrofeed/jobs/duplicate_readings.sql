-- Point and instant pairs stored more than once.
SELECT pointconfig_id, measure_datetime, count(*) AS rows, count(DISTINCT calculated_measure) AS "values",
       count(*) FILTER (WHERE calculated_measure IS NULL) AS nulls,
       min(calculated_measure) AS min_value, max(calculated_measure) AS max_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM measure_raw GROUP BY 1, 2 HAVING count(*) > 1
