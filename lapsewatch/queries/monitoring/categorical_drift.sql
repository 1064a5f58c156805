WITH logged AS (
    SELECT month, unnest(['region', 'canal']) AS feature, unnest([region, canal]) AS level
    FROM $logged_predictions
), trained AS (
    SELECT unnest(['region', 'canal']) AS feature, unnest([region, canal]) AS stored
    FROM $churn_features customers
    LEFT JOIN shop_users USING (user_id)
), counts AS (
    SELECT month, feature, level, sum(in_base) AS base, sum(1 - in_base) AS now
    FROM (
        SELECT *, 0 AS in_base FROM logged
        UNION ALL
        SELECT month, feature, coalesce(nullif(lower(trim(stored, ' ')), ''), 'unknown'), 1
        FROM trained
        JOIN (SELECT DISTINCT month, feature FROM logged) USING (feature)
    )
    GROUP BY ALL
), shares AS (
    SELECT month, feature, level,
           coalesce(base / nullif(sum(base) OVER mix, 0), 0) AS base_share,
           now / sum(now) OVER mix AS current_share,
           base = 0 AS unseen
    FROM counts
    WINDOW mix AS (PARTITION BY month, feature)
)
SELECT *,
       sum(abs(current_share - base_share)) OVER (PARTITION BY month, feature) / 2 AS distance,
       round(distance, 9) > 0.1 AS drifted
FROM shares
