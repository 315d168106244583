"""Storage layer: feed schemas, file readers and writers, and the warehouse."""
