"""Input validation and drift monitoring for recent data and predictions."""
