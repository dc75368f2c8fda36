"""Summary reports on race results."""
