"""Replicas of the source tables: current, incremental and historical."""
