WITH snapshots (day, history_from, rebuy_from) AS (
    VALUES (DATE '2025-06-30', DATE '-infinity', DATE '2025-06-30')
), cells AS (
    UNPIVOT (SELECT * EXCLUDE (snapshot_date, churn_30d) FROM $features_by_snapshot)
    ON COLUMNS(* EXCLUDE (user_id)) INTO NAME name VALUE value
), inputs AS (
    SELECT id, named, unnest((SELECT list(model_version) FROM model_bundles)) AS model_version
    FROM (
        SELECT user_id AS id, map_from_entries(list((name, value))) AS named FROM cells GROUP BY 1
    )
)
SELECT id AS user_id, model_version, proba_churn,
       if(proba_churn >= threshold_top10, 'ALTO', 'BAJO') AS riesgo
FROM $bundle_scores scores
JOIN model_bundles USING (model_version)
