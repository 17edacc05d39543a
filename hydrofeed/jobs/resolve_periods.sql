-- Kind and date of every request's period text.
WITH parsed AS (
    SELECT request_id, period,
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
)
SELECT request_id,
       CASE WHEN period IS NULL OR period = '' THEN 'missing' WHEN d IS NULL THEN 'rejected' ELSE 'resolved' END AS kind,
       d AS period_date
FROM parsed
