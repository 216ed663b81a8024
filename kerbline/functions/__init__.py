"""Column expressions for numeric, timestamp, geospatial and strict JSON operations."""
