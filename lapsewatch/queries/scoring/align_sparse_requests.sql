WITH inputs AS (
    SELECT *, map_from_entries([(name, coalesce(sent[name], 0)) FOR name IN feature_cols]) AS seen
    FROM (
        SELECT *, (SELECT feature_cols FROM $current_bundle) AS feature_cols
        FROM $decoded_sparse_requests
    )
), summed AS (
    SELECT request_id, valid, sent, list_sum(map_values(seen)) AS total,
           seen['freq_180'] AS freq_180,
           seen['spend_total'] AS spend_total,
           seen['spend_avg'] AS spend_avg,
           seen['coupon_rate'] AS coupon_rate,
           seen['recency_days'] AS recency_days,
           seen['tenure_days'] AS tenure_days,
           seen['arpu'] AS arpu,
           seen['share_Accesorio'] AS share_Accesorio,
           seen['share_Cerveza'] AS share_Cerveza,
           seen['share_Destilado'] AS share_Destilado,
           seen['share_Vino'] AS share_Vino,
           seen['region_Norte'] AS region_Norte,
           seen['region_Sur'] AS region_Sur,
           seen['canal_Web'] AS canal_Web,
           seen['canal_WhatsApp'] AS canal_WhatsApp
    FROM inputs
), assessed AS (
    SELECT * EXCLUDE (valid, sent, total),
           CASE WHEN NOT valid THEN 'invalid'
                WHEN sent IS NULL THEN 'empty'
                WHEN total = 0 THEN 'zero_sum'
           END AS reject_reason
    FROM summed
)
SELECT request_id, reject_reason,
       if(reject_reason IS NULL, COLUMNS(* EXCLUDE (request_id, reject_reason)), NULL) AS "\0"
FROM assessed
