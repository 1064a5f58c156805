WITH groups AS (
    SELECT run_id, candidate, list(proba_churn ORDER BY proba_churn) AS scores
    FROM holdout_scores
    GROUP BY ALL
), positions AS (
    SELECT *, (100 - top_percent) * (len(scores) - 1) AS hundredths
    FROM (SELECT *, unnest([1, 5, 10, 20, 30, 50]) AS top_percent FROM groups)
), neighbours AS (
    SELECT *, scores[hundredths // 100 + 1] AS low, scores[(hundredths + 99) // 100 + 1] AS high
    FROM positions
)
SELECT run_id, candidate, top_percent, low + (high - low) * (hundredths % 100 / 100) AS threshold
FROM neighbours
