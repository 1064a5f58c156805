SELECT model_version, month, precision_top10, recall_top10,
       coalesce(precision_top10 < 0.80 OR recall_top10 < 0.12, false) AS below_floor,
       coalesce(
           precision_top10 < 0.80 - 2 * sqrt(0.80 * 0.20 / nullif(flagged, 0))
           OR recall_top10 < 0.12 - 2 * sqrt(0.12 * 0.88 / nullif(churners, 0)), false
       ) AS beyond_chance
FROM $backtest_metrics
