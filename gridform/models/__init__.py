"""Model training, persistence and scoring. Training rows always stay distributed."""
