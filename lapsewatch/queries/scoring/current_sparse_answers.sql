WITH routed AS (
    SELECT *, (SELECT max(model_version) FROM model_bundles) AS model_version
    FROM $decoded_sparse_requests
)
SELECT * FROM $sparse_answers
