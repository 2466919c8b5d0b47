"""Read-only reports on clusters, data quality and feed health."""
