SELECT * FROM model_bundles
QUALIFY model_version = max(model_version) OVER (PARTITION BY deployed_at)
