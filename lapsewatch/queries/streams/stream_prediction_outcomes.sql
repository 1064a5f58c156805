SELECT predicted_on, model_version,
       count(*) FILTER (riesgo = 'ALTO' AND churned = 1) AS true_positives,
       count(*) FILTER (riesgo = 'ALTO' AND churned = 0) AS false_positives,
       count(*) FILTER (riesgo <> 'ALTO' AND churned = 1) AS false_negatives,
       count(*) FILTER (riesgo <> 'ALTO' AND churned = 0) AS true_negatives
FROM $label_prediction_outcomes
GROUP BY ALL
