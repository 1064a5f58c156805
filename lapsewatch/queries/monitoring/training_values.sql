SELECT feature, value
FROM (
    UNPIVOT $churn_features
    ON freq_180, spend_total, recency_days, tenure_days INTO NAME feature VALUE value
)
