"""Data quality checks that gate publishing, and repairs for errors in the source feeds."""
