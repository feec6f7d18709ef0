"""Fitted models: the feature model (lookups learned on train), vectors, PCA, regressors, tuning."""
