"""The cleaned and metric tables, their data quality tests and the build that publishes them."""
