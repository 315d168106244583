"""General-purpose DataFrame operators that tolerate skew: no hot key has to fit in a single task."""
