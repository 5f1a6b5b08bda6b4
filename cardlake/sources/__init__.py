"""Data sources and sinks: tables, topics, the data lake and the SQL catalog."""
