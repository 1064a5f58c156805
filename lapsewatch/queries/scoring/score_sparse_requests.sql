SELECT request_id, reject_reason, proba_churn, is_top10_risk,
       if(reject_reason IS NULL, threshold_top10, NULL) AS threshold_top10,
       if(reject_reason IS NULL, best_model_name, NULL) AS best_model_name,
       if(reject_reason IS NULL, array_to_string(feature_cols, ','), NULL) AS input_used_features
FROM $current_sparse_answers
