"""Data quality checks for each stage: the export, the topic and the lake."""
