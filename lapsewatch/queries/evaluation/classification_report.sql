WITH predictions AS (
    SELECT run_id, candidate, y_true, is_top10_risk::INT AS predicted, unnest([0, 1]) AS class
    FROM holdout_scores
    JOIN $flag_top_risk flags USING (run_id, candidate, user_id)
), classes AS (
    SELECT run_id, candidate, class::VARCHAR AS report_row,
           coalesce(avg((y_true = class)::INT) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (y_true = class), 0) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
           count(*) FILTER (y_true = class) AS n,
           avg((predicted = y_true)::INT) AS accuracy
    FROM predictions
    GROUP BY run_id, candidate, class
)
SELECT run_id, candidate, report_row, p AS precision, r AS recall, f1, n AS support, accuracy
FROM classes
UNION ALL
SELECT run_id, candidate, 'macro', avg(p), avg(r), avg(f1), sum(n)::BIGINT, max(accuracy)
FROM classes
GROUP BY run_id, candidate
UNION ALL
SELECT run_id, candidate, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n),
       sum(f1 * n) / sum(n), sum(n)::BIGINT, max(accuracy)
FROM classes
GROUP BY run_id, candidate
