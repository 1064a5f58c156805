WITH checked AS (
    SELECT model_version, replica, ts, ok,
           ok AND try_cast(answered_width::VARCHAR AS DOUBLE) = len(feature_cols)
              AND abs(try_cast(answered_threshold::VARCHAR AS DOUBLE) - threshold_top10) <= 1e-9
               AS confirms
    FROM $assessed_probes probes
    ASOF JOIN $deployments live ON ts >= deployed_at
)
SELECT model_version, replica,
       count(*) AS probes,
       count(*) FILTER (ok) AS ok_probes,
       count(*) FILTER (ok AND confirms IS NOT TRUE) AS stale_probes,
       min(ts) FILTER (confirms) AS first_confirmed_at
FROM checked
GROUP BY ALL
