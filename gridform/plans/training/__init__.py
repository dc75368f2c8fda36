"""Model training and evaluation jobs."""
