"""Training, evaluating, explaining and replacing the risk and claim classifiers."""
