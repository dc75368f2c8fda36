"""Iterative rating and graph algorithms over all drivers, teams and races."""
