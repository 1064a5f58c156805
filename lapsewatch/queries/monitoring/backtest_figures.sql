-- The backtest of each group of `scored` (grp, score, label, riesgo), which the enclosing query
-- defines.
SELECT grp,
       count(*) AS predictions,
       count(*) FILTER (label = 1) AS churners,
       count(*) FILTER (riesgo = 'ALTO') AS flagged,
       avg(negatives_beaten) FILTER (label = 1) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS pr_auc,
       avg(label) FILTER (riesgo = 'ALTO') AS precision_top10,
       avg((riesgo = 'ALTO')::INT) FILTER (label = 1) AS recall_top10
FROM $scores_in_order
GROUP BY grp
