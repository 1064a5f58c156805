SELECT request_id, received_at, reject_reason, proba_churn, is_top10_risk
FROM $current_sparse_answers
