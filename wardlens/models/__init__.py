"""Spark ML classifiers: data preparation, encoding, training, explainability and versioning."""
