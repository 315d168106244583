"""Dimension tables derived from the order lines, and the star schema for dashboard tools."""
