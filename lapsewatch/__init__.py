"""Customer churn analytics on Spark: features, calibrated models, scoring and monitoring."""

__version__ = "0.1.0"
