"""Batch scoring and diagnostics for the saved tree model on historical races."""
