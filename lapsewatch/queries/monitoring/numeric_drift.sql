SELECT month, feature, count(*) AS n, base_mean, base_std,
       avg(value) AS current_mean,
       stddev_pop(value) AS current_std,
       (current_mean - base_mean) / nullif(base_std, 0) AS mean_shift,
       current_std / nullif(base_std, 0) AS std_ratio,
       coalesce(abs(mean_shift) > 0.5 OR std_ratio NOT BETWEEN 0.5 AND 2, false) AS drifted
FROM $logged_values logged
LEFT JOIN $training_moments baseline USING (feature)
GROUP BY month, feature, base_mean, base_std
