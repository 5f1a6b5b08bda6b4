"""Behavioural segmentation and fraud scoring models."""
