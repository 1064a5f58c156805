WITH encoded AS (
    SELECT request_id, reject_reason,
           numbers['freq_180'] AS freq_180,
           numbers['spend_total'] AS spend_total,
           numbers['spend_avg'] AS spend_avg,
           numbers['coupon_rate'] AS coupon_rate,
           numbers['recency_days'] AS recency_days,
           numbers['tenure_days'] AS tenure_days,
           numbers['arpu'] AS arpu,
           numbers['share_Accesorio'] AS share_Accesorio,
           numbers['share_Cerveza'] AS share_Cerveza,
           numbers['share_Destilado'] AS share_Destilado,
           numbers['share_Vino'] AS share_Vino,
           (lower(trim(texts['region'], ' ')) = 'norte')::DOUBLE AS region_Norte,
           (lower(trim(texts['region'], ' ')) = 'sur')::DOUBLE AS region_Sur,
           (lower(trim(texts['canal'], ' ')) = 'web')::DOUBLE AS canal_Web,
           (lower(trim(texts['canal'], ' ')) = 'whatsapp')::DOUBLE AS canal_WhatsApp
    FROM $decoded_typed_requests
)
SELECT request_id, reject_reason,
       if(reject_reason IS NULL, COLUMNS(* EXCLUDE (request_id, reject_reason)), NULL) AS "\0"
FROM encoded
