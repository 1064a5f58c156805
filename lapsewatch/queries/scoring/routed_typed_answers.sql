-- Answers to the decoded requests of `routed`, which the enclosing query defines with the
-- model_version that serves each.
WITH inputs AS (
    SELECT request_id AS id, model_version,
           map_concat(numbers, MAP {
               'region': 0::DOUBLE,
               'canal': 0,
               'region_Norte': if(lower(trim(texts['region'], ' ')) = 'norte', 1, 0),
               'region_Sur': if(lower(trim(texts['region'], ' ')) = 'sur', 1, 0),
               'canal_Web': if(lower(trim(texts['canal'], ' ')) = 'web', 1, 0),
               'canal_WhatsApp': if(lower(trim(texts['canal'], ' ')) = 'whatsapp', 1, 0)
           }) AS named
    FROM routed
    WHERE reject_reason IS NULL
)
SELECT routed.*, reject_reason IS NULL AS accepted, proba_churn, threshold_top10,
       CASE WHEN proba_churn >= threshold_top10 THEN 'ALTO' WHEN accepted THEN 'BAJO' END AS riesgo
FROM routed
LEFT JOIN $bundle_scores scores ON scores.id = routed.request_id
LEFT JOIN model_bundles ON model_bundles.model_version = scores.model_version
