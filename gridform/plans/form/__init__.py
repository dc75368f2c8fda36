"""Rolling driver and team form features used for model training."""
