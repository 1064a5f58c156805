SELECT DISTINCT * REPLACE (
           coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown') AS region,
           coalesce(nullif(lower(trim(canal, ' ')), ''), 'unknown') AS canal
       ),
       (logged_at AT TIME ZONE 'UTC')::DATE AS day,
       date_trunc('month', logged_at AT TIME ZONE 'UTC')::DATE AS month
FROM prediction_log
