"""Batch jobs over the shop's change logs, grouped by the team that runs them."""
