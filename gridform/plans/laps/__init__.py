"""Storage, aggregation and approximate statistics for the lap feed, by far the largest input."""
