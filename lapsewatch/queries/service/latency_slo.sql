SELECT replica, day,
       count(*) AS requests,
       count(*) FILTER (predict_ms >= 300) AS slow_requests,
       avg(predict_ms) AS mean_ms,
       quantile_cont(predict_ms, 0.95) AS p95_ms,
       round(p95_ms, 9) >= 300 AS breach
FROM $service_calls
WHERE predict_ms IS NOT NULL
GROUP BY replica, day
