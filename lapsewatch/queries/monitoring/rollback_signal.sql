WITH backtest AS $backtest_metrics
SELECT n.model_version, n.month, p.model_version AS previous_version,
       n.predictions, p.predictions AS previous_predictions,
       n.pr_auc, p.pr_auc AS previous_pr_auc,
       coalesce(n.pr_auc < 0.9 * p.pr_auc, false) AS rollback
FROM backtest n
ASOF JOIN backtest p ON n.month = p.month AND n.model_version > p.model_version
