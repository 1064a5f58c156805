WITH numbered AS (
    SELECT *, row_number() OVER in_order AS place, lag(ok) OVER in_order AS ok_before,
           count(*) OVER (PARTITION BY replica) AS probes
    FROM $assessed_probes
    WINDOW in_order AS (PARTITION BY replica ORDER BY ts, probe_id)
)
SELECT probe_id AS first_probe_id, replica, ts AS started_at,
       lead(ts) OVER changes AS recovered_at,
       coalesce(lead(place) OVER changes, probes + 1) - place AS failed_probes,
       (epoch_us(recovered_at) - epoch_us(ts)) / 1e6 AS duration_seconds
FROM numbered
WHERE ok IS DISTINCT FROM ok_before
WINDOW changes AS (PARTITION BY replica ORDER BY place)
QUALIFY NOT ok
