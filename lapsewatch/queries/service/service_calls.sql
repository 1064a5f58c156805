SELECT DISTINCT log_id, ts, replica, endpoint, status,
       (ts AT TIME ZONE 'UTC')::DATE AS day,
       coalesce(status BETWEEN 400 AND 599 AND status NOT IN (400, 422), false) AS failed,
       CASE WHEN endpoint = '/predict' AND isfinite(latency_ms) AND latency_ms >= 0
            THEN latency_ms END AS predict_ms
FROM service_log
