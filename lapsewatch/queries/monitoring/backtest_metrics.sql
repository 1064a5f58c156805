WITH scored AS (
    SELECT {'model_version': model_version, 'month': date_trunc('month', predicted_on)::DATE}
               AS grp,
           proba_churn AS score, churned AS label, riesgo
    FROM $label_prediction_outcomes
)
SELECT grp.*, * EXCLUDE (grp) FROM $backtest_figures
