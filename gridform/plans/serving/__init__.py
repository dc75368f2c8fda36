"""Serving jobs that turn entry sheets for upcoming races into predictions."""
