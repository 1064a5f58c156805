SELECT run_id, candidate,
       least(floor(10 * proba_churn), 9)::INT AS band,
       count(*) AS customers,
       avg(proba_churn) AS mean_proba,
       avg(y_true) AS churn_rate,
       avg(pow(proba_churn - y_true, 2)) AS brier
FROM holdout_scores
GROUP BY ALL
