WITH snapshots (day, history_from, rebuy_from) AS (
    SELECT DISTINCT trained_on, DATE '-infinity', trained_on FROM model_bundles
), described AS (
    -- Baseline rows have no month.
    SELECT model_version, NULL::DATE AS month, freq_180, spend_total, recency_days, tenure_days,
           coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown') AS region,
           coalesce(nullif(lower(trim(canal, ' ')), ''), 'unknown') AS canal
    FROM $features_by_snapshot customers
    JOIN model_bundles ON trained_on = snapshot_date
    LEFT JOIN shop_users USING (user_id)
    UNION ALL
    SELECT model_version, month, freq_180, spend_total, recency_days, tenure_days, region, canal
    FROM $logged_predictions
), moments AS (
    SELECT model_version, month, feature, count(*) AS n, avg(value) AS mean,
           stddev_pop(value) AS std
    FROM (
        UNPIVOT described
        ON freq_180, spend_total, recency_days, tenure_days INTO NAME feature VALUE value
    )
    WHERE isfinite(value)
    GROUP BY ALL
), counts AS (
    SELECT model_version, month, feature, level, count(*) AS holders
    FROM (UNPIVOT described ON region, canal INTO NAME feature VALUE level)
    GROUP BY ALL
), shares AS (
    SELECT *, holders / n AS share
    FROM (
        SELECT *, (sum(holders) OVER (PARTITION BY model_version, month, feature))::BIGINT AS n
        FROM counts
    )
), figures AS (
    SELECT model_version, now.month, feature, base.n AS base_n, now.n, base.mean AS base_mean,
           base.std AS base_std, (now.mean - base.mean) / nullif(base.std, 0) AS mean_shift,
           now.std / nullif(base.std, 0) AS std_ratio
    FROM moments now JOIN moments base USING (model_version, feature)
    WHERE base.month IS NULL AND now.month IS NOT NULL
    UNION ALL BY NAME
    SELECT model_version, now.month, feature, base_n, now.n,
           1 - sum(least(now.share, coalesce(base.share, 0))) AS distance,
           sum(if(base.share IS NULL, now.share, 0)) AS unseen_share
    FROM shares now
    JOIN (SELECT DISTINCT model_version, feature, n AS base_n FROM shares WHERE month IS NULL)
        USING (model_version, feature)
    LEFT JOIN (FROM shares WHERE month IS NULL) base USING (model_version, feature, level)
    WHERE now.month IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       coalesce(abs(mean_shift) > 0.5 OR std_ratio NOT BETWEEN 0.5 AND 2
                OR round(distance, 9) > 0.1, false) AS drifted
FROM figures
