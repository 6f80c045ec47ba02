"""Data sources and sinks: topics, database tables and Parquet tables."""
