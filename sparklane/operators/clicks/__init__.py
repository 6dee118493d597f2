"""Feature engineering, click models and model evaluation for an ad click log and its lookup tables."""
