-- Features and label for each row of `snapshots` (day, history_from, rebuy_from), which the
-- enclosing query defines.
WITH history AS (
    SELECT s.day, s.rebuy_from, o.user_id,
           count(order_id) AS freq_180,
           coalesce(sum(amount), 0)::DOUBLE AS spend_total,
           coalesce(avg(amount), 0) AS spend_avg,
           coalesce(avg(coupon_flag), 0) AS coupon_rate,
           (s.day - max(order_date))::INT AS recency_days,
           coalesce(nullif(sum(amount) FILTER (category IS NOT NULL), 0), 1)::DOUBLE AS divisor,
           coalesce(sum(amount) FILTER (category = 'Accesorio'), 0)::DOUBLE AS accesorio,
           coalesce(sum(amount) FILTER (category = 'Cerveza'), 0)::DOUBLE AS cerveza,
           coalesce(sum(amount) FILTER (category = 'Destilado'), 0)::DOUBLE AS destilado,
           coalesce(sum(amount) FILTER (category = 'Vino'), 0)::DOUBLE AS vino
    FROM shop_orders o
    JOIN snapshots s ON o.order_date BETWEEN s.history_from AND s.day
    WHERE o.user_id IS NOT NULL
    GROUP BY s.day, s.rebuy_from, o.user_id
)
SELECT h.day AS snapshot_date, h.user_id, freq_180, spend_total, spend_avg, coupon_rate,
       recency_days,
       greatest(coalesce(h.day - signup_date, 0), 0)::INT AS tenure_days,
       if(signup_date IS NULL, 0, spend_total / (tenure_days / 30 + 1e-9)) AS arpu,
       accesorio / divisor AS share_Accesorio,
       cerveza / divisor AS share_Cerveza,
       destilado / divisor AS share_Destilado,
       vino / divisor AS share_Vino,
       if(region = 'Norte', 1, 0) AS region_Norte,
       if(region = 'Sur', 1, 0) AS region_Sur,
       if(canal = 'Web', 1, 0) AS canal_Web,
       if(canal = 'WhatsApp', 1, 0) AS canal_WhatsApp,
       if(EXISTS (
           FROM shop_orders r
           WHERE r.user_id = h.user_id AND r.order_date BETWEEN h.rebuy_from AND h.day + 30
       ), 0, 1) AS churn_30d
FROM history h
LEFT JOIN shop_users u ON u.user_id = h.user_id
