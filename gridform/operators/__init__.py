"""DataFrame transformations that give exact results and balanced partitions under key skew."""
