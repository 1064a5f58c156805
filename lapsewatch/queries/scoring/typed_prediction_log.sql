SELECT date_trunc('second', received_at) AS logged_at, proba_churn, riesgo,
       wholes['freq_180'] AS freq_180,
       numbers['spend_total'] AS spend_total,
       wholes['recency_days'] AS recency_days,
       wholes['tenure_days'] AS tenure_days,
       texts['region'] AS region,
       texts['canal'] AS canal,
       user_id, request_id, request_id AS prediction_id, model_version
FROM $typed_answers
WHERE accepted
