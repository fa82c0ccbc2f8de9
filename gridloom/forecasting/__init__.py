"""Feature engineering, training and prediction for the demand models."""
