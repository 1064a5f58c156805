WITH calls AS (
    SELECT day, count(*) AS requests, avg(failed::INT) AS error_rate, avg(predict_ms) AS mean_ms,
           quantile_cont(predict_ms, 0.95) AS p95_ms
    FROM $service_calls
    GROUP BY day
), uptime AS (
    SELECT day, sum(ok_seconds) / sum(observed_seconds) AS availability
    FROM $health_availability
    GROUP BY day
)
SELECT day, coalesce(requests, 0) AS requests, error_rate, mean_ms, p95_ms,
       round(p95_ms, 9) >= 300 AS latency_breach, availability
FROM calls
FULL JOIN uptime USING (day)
