"""Batch jobs that support ingestion: envelope unwrapping, snapshots and dead-letter handling."""
