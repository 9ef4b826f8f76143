-- First and last day of the calendar month before each UTC posting date.
WITH days AS (SELECT DISTINCT CAST(date AT TIME ZONE 'UTC' AS DATE) AS date FROM raw_posts)
SELECT date,
       CAST(date_trunc('month', date) - INTERVAL 1 MONTH AS DATE) AS first_day,
       CAST(date_trunc('month', date) - INTERVAL 1 DAY AS DATE) AS last_day
FROM days
