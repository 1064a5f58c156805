"""Churn models: learners, their calibration, and the versioned bundles that scorers load."""
