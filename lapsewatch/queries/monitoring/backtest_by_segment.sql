WITH levels AS (
    SELECT prediction_id, unnest(['region', 'canal']) AS feature, unnest([region, canal]) AS level
    FROM $logged_predictions
), scored AS (
    SELECT {'model_version': model_version, 'feature': feature, 'level': level} AS grp,
           proba_churn AS score, churned AS label, riesgo
    FROM $label_prediction_outcomes outcomes
    JOIN levels USING (prediction_id)
)
SELECT grp.*, * EXCLUDE (grp) FROM $backtest_figures
