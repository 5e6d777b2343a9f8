"""Request validation, model scoring and prediction logging."""
