-- The delivered columns of snapshot 20240201.
SELECT datetime, tag, value, profit, connections FROM consumption_mart WHERE ref_date = '20240201'
