-- Size and totals of each snapshot.
SELECT ref_date, count(*) AS rows, count(DISTINCT tag) AS tags,
       CAST(sum(CAST(value AS DECIMAL(24, 6))) AS DOUBLE) AS value_sum,
       CAST(sum(CAST(profit AS DECIMAL(24, 6))) AS DOUBLE) AS profit_sum,
       count(*) FILTER (WHERE connections IS NULL) AS connections_null,
       min(datetime) AS first_day, max(datetime) AS last_day
FROM consumption_mart GROUP BY ref_date
