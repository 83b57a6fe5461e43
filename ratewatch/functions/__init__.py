"""Column-level building blocks: patterns, time buckets, rates and JSON values."""
