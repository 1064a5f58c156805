SELECT * FROM $customer_scores_by_version
WHERE model_version = (SELECT max(model_version) FROM model_bundles)
