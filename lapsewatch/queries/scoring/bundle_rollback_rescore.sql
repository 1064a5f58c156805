SELECT * FROM $customer_scores_by_version
WHERE model_version = (
    SELECT min(model_version) FROM (FROM model_bundles ORDER BY model_version DESC LIMIT 2)
)
