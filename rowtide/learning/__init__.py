"""Models trained on the change logs and evaluated on held-out data."""
