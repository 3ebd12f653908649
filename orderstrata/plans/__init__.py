"""Warehouse layers, reports and data quality checks, implemented as DataFrame transformations."""
