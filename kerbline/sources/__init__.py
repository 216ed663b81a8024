"""Data sources and sinks: Parquet tables, message topics and a relational database."""
