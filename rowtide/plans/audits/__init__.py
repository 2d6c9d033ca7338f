"""Data quality audits that report anomalous rows, offsets or JSON fields."""
