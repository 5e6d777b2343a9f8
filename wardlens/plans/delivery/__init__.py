"""Validate, load and merge a delivery of raw patient, visit and billing records."""
