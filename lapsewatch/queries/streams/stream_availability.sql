SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       count(*) AS probes,
       count(*) FILTER (ok) AS ok_probes,
       avg(ok::INT) AS ok_share,
       count(DISTINCT replica) FILTER (NOT ok) AS failing_replicas
FROM $assessed_probes
GROUP BY ALL
