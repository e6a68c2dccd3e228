"""DataFrame-in, DataFrame-out operators of the adoption jobs."""
