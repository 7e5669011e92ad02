"""Corpus operator kernels that process one batch, block or shard. Spark partitions, shuffles and merges the data."""
