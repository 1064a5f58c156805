SELECT feature, avg(value) AS base_mean, stddev_pop(value) AS base_std
FROM $training_values
GROUP BY feature
