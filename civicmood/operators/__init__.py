"""DataFrame-in, DataFrame-out operators of the collection and analytics jobs."""
