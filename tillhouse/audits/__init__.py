"""Data quality reports on issues in the source feeds and how the load silently handles them."""
