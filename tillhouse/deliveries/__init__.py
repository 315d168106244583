"""Validate, stage and quarantine records from CSV files delivered between refreshes."""
