"""NumPy routines that operate on a single bounded text batch, index shard or training sample."""
