WITH logged AS (
    SELECT {'month': month, 'feature': feature} AS grp, feature, value FROM $logged_values
), pooled AS (
    SELECT grp, value, 0 AS in_base FROM logged
    UNION ALL
    SELECT grp, value, 1
    FROM $training_values trained
    JOIN (SELECT DISTINCT grp, feature FROM logged) USING (feature)
)
SELECT grp.month, grp.feature,
       sum(in_base)::BIGINT AS base_n, sum(1 - in_base)::BIGINT AS current_n, ks_distance
FROM pooled
JOIN $ks_distances distances USING (grp)
GROUP BY ALL
