"""Vectorised helpers that process a single text chunk or shard. Spark distributes the work."""
