-- The period date and five delivered columns of every requested snapshot.
WITH parsed AS (
    SELECT request_id, requested_at, period,
           CASE
               WHEN regexp_full_match(period, '\d{4}-\d{1,2}-\d{1,2}') THEN TRY_CAST(period AS DATE)
               WHEN regexp_full_match(period, '\d{4}-\d{1,2}-\d{1,2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                   THEN TRY_CAST(split_part(period, ' ', 1) AS DATE)
               WHEN regexp_full_match(period, '\d{1,2}/\d{1,2}/\d{4}')
                   THEN TRY_CAST(regexp_replace(period, '^(\d{1,2})/(\d{1,2})/(\d{4})$', '\3-\2-\1') AS DATE)
               WHEN regexp_full_match(period, '\d{1,2}/\d{4}')
                   THEN TRY_CAST(regexp_replace(period, '^(\d{1,2})/(\d{4})$', '\2-\1-1') AS DATE)
           END AS d
    FROM period_requests
), effective AS (
    SELECT request_id,
           CASE WHEN period IS NULL OR period = '' THEN CAST(date_trunc('month', requested_at) - INTERVAL 1 MONTH AS DATE)
                ELSE d END AS period_date
    FROM parsed
), keys AS (
    SELECT period_date, strftime(period_date, '%Y%m%d') AS ref_key, count(*) AS requests
    FROM effective WHERE period_date IS NOT NULL GROUP BY period_date
)
SELECT k.period_date, c.datetime, c.tag, c.value, c.profit, c.connections
FROM consumption_mart c JOIN keys k ON k.ref_key = c.ref_date
