"""Models trained on the Gold tables."""
