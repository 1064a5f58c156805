SELECT coalesce(endpoint, 'unknown') AS endpoint, day,
       count(*) AS requests,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IN (400, 422)) AS expected_refusals,
       count(*) FILTER (failed AND status < 500) AS unexpected_client_errors,
       count(*) FILTER (status IS NULL) AS no_status,
       avg(failed::INT) AS error_rate
FROM $service_calls
GROUP BY 1, 2
