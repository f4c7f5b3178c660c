"""Join, ranking, sampling and aggregation helpers that stay distributed regardless of data size or skew."""
