"""Evaluate, rank and recalibrate podium probabilities published by external models."""
