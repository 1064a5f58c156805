WITH snapshots (day, history_from, rebuy_from) AS (
    VALUES (DATE '2025-06-30', DATE '-infinity', DATE '2025-06-30')
), customers AS (
    SELECT user_id, map_from_entries(list((name, value))) AS named
    FROM (
        UNPIVOT (SELECT * EXCLUDE (snapshot_date, churn_30d) FROM $features_by_snapshot)
        ON COLUMNS(* EXCLUDE (user_id)) INTO NAME name VALUE value
    )
    GROUP BY user_id
), per_feature AS (
    SELECT scores.*, named, unnest(feature_cols) AS feature,
           unnest(range(len(feature_cols))) AS place
    FROM $score_customer_base scores
    JOIN customers USING (user_id)
    JOIN model_bundles USING (model_version)
), flagged AS (
    SELECT *, coalesce(named[feature], 0) AS value,
           median(coalesce(named[feature], 0)) OVER (PARTITION BY feature) AS typical_value,
           [user_id, place] AS id
    FROM per_feature
    QUALIFY riesgo = 'ALTO'
), altered AS (
    WITH inputs AS (
        SELECT id, model_version, map_concat(named, map([feature], [typical_value])) AS named
        FROM flagged
    )
    SELECT id, proba_churn AS proba_if_typical FROM $bundle_scores
)
SELECT user_id, feature, value, typical_value, proba_churn, proba_if_typical,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(proba_if_typical, 9), place))::INT
           AS reason_rank
FROM flagged
JOIN altered USING (id)
