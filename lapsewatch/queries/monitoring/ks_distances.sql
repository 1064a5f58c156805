-- The distance between the two sides of each group of `pooled` (grp, value, in_base), which the
-- enclosing query defines.
SELECT grp, max(abs(base_share - current_share)) AS ks_distance
FROM (
    SELECT grp,
           sum(in_base) OVER up_to / nullif(sum(in_base) OVER whole, 0) AS base_share,
           sum(1 - in_base) OVER up_to / sum(1 - in_base) OVER whole AS current_share
    FROM pooled
    WINDOW whole AS (PARTITION BY grp), up_to AS (PARTITION BY grp ORDER BY value)
)
GROUP BY grp
