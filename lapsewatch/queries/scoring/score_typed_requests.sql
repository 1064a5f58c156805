SELECT request_id, accepted, proba_churn, riesgo, threshold_top10 FROM $typed_answers
