"""Build, validate, correct and export the race history (one row per driver and race)."""
