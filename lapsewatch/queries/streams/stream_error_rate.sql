SELECT to_timestamp((floor(epoch(ts) / 900) - quarters_back) * 900) AS window_start,
       count(*) AS requests,
       count(*) FILTER (failed) AS errors,
       avg(failed::INT) AS error_rate
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM $service_calls)
GROUP BY ALL
