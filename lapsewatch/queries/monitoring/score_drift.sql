WITH logged AS (
    SELECT *, {'model_version': model_version, 'month': month} AS grp,
           month = min(month) OVER (PARTITION BY model_version) AS earliest
    FROM $logged_predictions
), pooled AS (
    SELECT grp, proba_churn AS value, 0 AS in_base FROM logged WHERE NOT earliest
    UNION ALL
    SELECT later.grp, proba_churn, 1
    FROM logged
    JOIN (SELECT DISTINCT grp, model_version FROM logged WHERE NOT earliest) later
        USING (model_version)
    WHERE earliest
)
SELECT model_version, month,
       count(*) AS predictions,
       avg(proba_churn) AS mean_proba,
       avg((riesgo = 'ALTO')::INT) AS high_risk_share,
       ks_distance
FROM logged
LEFT JOIN $ks_distances distances USING (grp)
GROUP BY ALL
