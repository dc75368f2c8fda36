"""Race history, rolling form and podium prediction on Apache Spark."""

__version__ = "0.1.0"
