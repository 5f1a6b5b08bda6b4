"""End-to-end pipelines from the source data to the dashboard tables."""
