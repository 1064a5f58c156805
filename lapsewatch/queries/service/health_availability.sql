WITH stretches AS (
    SELECT replica, ok, ts AT TIME ZONE 'UTC' AS since,
           lead(ts AT TIME ZONE 'UTC') OVER (PARTITION BY replica ORDER BY ts, probe_id) AS till
    FROM $assessed_probes
), pieces AS (
    SELECT *, epoch_us(least(till, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight))
        AS micros
    FROM (
        SELECT *,
               unnest(generate_series(date_trunc('day', since), till, INTERVAL 1 DAY)) AS midnight
        FROM stretches
    )
)
SELECT replica, midnight::DATE AS day,
       sum(micros) / 1e6 AS observed_seconds,
       sum(if(ok, micros, 0)) / 1e6 AS ok_seconds,
       ok_seconds / observed_seconds AS availability
FROM pieces
WHERE micros > 0
GROUP BY replica, midnight
