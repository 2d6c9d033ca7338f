"""Live dashboard metrics, computed directly from the raw logs."""
