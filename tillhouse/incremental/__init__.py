"""Incremental updates to the stored raw tables, fact table and marts between full refreshes.

Every job is idempotent and can be safely rerun after an interruption at any point.
"""
