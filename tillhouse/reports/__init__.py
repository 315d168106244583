"""Exact business reports that supplement the five marts."""
