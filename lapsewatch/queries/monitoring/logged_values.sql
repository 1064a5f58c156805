SELECT prediction_id, user_id, day, month, feature, value
FROM (
    UNPIVOT $logged_predictions
    ON freq_180, spend_total, recency_days, tenure_days INTO NAME feature VALUE value
)
WHERE isfinite(value)
