"""Change data capture (CDC) analytics on Spark: ingest events, rebuild state, publish metrics."""

__version__ = "0.1.0"
