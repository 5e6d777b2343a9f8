"""Historical model performance, evaluated against the ground truth now available."""
