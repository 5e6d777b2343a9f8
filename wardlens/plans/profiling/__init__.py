"""Descriptive statistics of the encounters."""
