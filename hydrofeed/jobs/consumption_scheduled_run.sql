-- The regular export on 2024-03-05 delivers February: snapshot 20240201.
SELECT datetime, tag, value, profit, connections FROM consumption_mart WHERE ref_date = '20240201'
