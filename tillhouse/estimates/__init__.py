"""Sketches and sampling for queries that don't need exact results."""
