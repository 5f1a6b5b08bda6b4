"""Metrics for the fraud dashboard. Each report takes typed transactions."""
