SELECT run_id, candidate, roc.roc_auc, pr_auc,
       (row_number() OVER best_first)::INT AS place,
       place = 1 AS is_best
FROM $roc_auc roc
JOIN $average_precision pr USING (run_id, candidate)
WINDOW best_first AS (
    PARTITION BY run_id
    ORDER BY round(pr_auc, 9) DESC NULLS LAST,
             list_position(['LogReg', 'RandomForest', 'GBM'], candidate) NULLS LAST,
             candidate
)
