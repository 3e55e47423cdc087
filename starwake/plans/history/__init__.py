"""Maintain and query the two SCD Type 2 tables."""
