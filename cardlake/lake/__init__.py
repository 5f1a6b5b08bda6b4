"""Batch jobs for loading, maintaining and querying stored transactions."""
