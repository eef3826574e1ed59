"""Feature preprocessing, regressors and model selection."""
