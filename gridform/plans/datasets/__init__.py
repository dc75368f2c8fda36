"""Training datasets: chronological splits and folds, feature encoding and statistics."""
