"""Operational, financial and data quality reports over the store."""
