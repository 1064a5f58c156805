WITH routed AS (
    SELECT requests.*, model_version
    FROM $decoded_sparse_requests requests
    ASOF LEFT JOIN $deployments live ON received_at >= deployed_at
)
SELECT request_id, model_version, reject_reason, proba_churn, is_top10_risk FROM $sparse_answers
