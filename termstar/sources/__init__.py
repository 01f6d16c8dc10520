"""Data sources and sinks: Parquet extracts, CSV deliveries, stored tables and scratch storage."""
