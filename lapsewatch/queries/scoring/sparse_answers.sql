-- Answers to the decoded requests of `routed`, which the enclosing query defines with the
-- model_version that serves each.
WITH assessed AS (
    SELECT *,
           CASE WHEN model_version IS NULL THEN 'no_model'
                WHEN NOT valid THEN 'invalid'
                WHEN sent IS NULL THEN 'empty'
                WHEN list_sum([coalesce(sent[name], 0) FOR name IN feature_cols]) = 0
                    THEN 'zero_sum'
           END AS reject_reason
    FROM routed
    LEFT JOIN model_bundles USING (model_version)
), inputs AS (
    SELECT request_id AS id, model_version, sent AS named FROM assessed WHERE reject_reason IS NULL
)
SELECT assessed.*, proba_churn, proba_churn >= threshold_top10 AS is_top10_risk
FROM assessed
LEFT JOIN $bundle_scores scores ON scores.id = assessed.request_id
