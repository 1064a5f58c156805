SELECT day, feature, count(*) AS n, avg(value) AS current_mean,
       (current_mean - base_mean) / nullif(base_std, 0) AS mean_shift,
       coalesce(abs(mean_shift) > 0.5, false) AS drifted
FROM $logged_values logged
LEFT JOIN $training_moments baseline USING (feature)
GROUP BY day, feature, base_mean, base_std
