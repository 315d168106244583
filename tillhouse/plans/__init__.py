"""DataFrame transformations that define each warehouse layer, shared by batch and streaming jobs."""
