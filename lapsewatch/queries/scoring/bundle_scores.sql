-- The score of each row of `inputs` (id, model_version, named), which the enclosing query defines;
-- `named` maps feature names to values.
WITH per_fold AS (
    SELECT id, model_version, [coalesce(named[name], 0) FOR name IN feature_cols] AS x,
           unnest(folds, max_depth := 2)
    FROM inputs
    JOIN model_bundles USING (model_version)
), margins AS (
    SELECT *,
           intercept + list_sum([weights[i] * x[i] / scales[i] FOR i IN range(1, len(x) + 1)]) AS m
    FROM per_fold
), placed AS (
    SELECT *, len([knot FOR knot IN knots_x IF knot <= m]) AS k FROM margins
)
SELECT id, model_version,
       avg(CASE WHEN k = 0 THEN knots_y[1]
                WHEN k = len(knots_x) THEN knots_y[k]
                ELSE knots_y[k] + (knots_y[k + 1] - knots_y[k])
                    * (m - knots_x[k]) / (knots_x[k + 1] - knots_x[k]) END) AS proba_churn
FROM placed
GROUP BY ALL
