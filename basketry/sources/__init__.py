"""Data I/O: explicit schemas, CSV, Parquet, versioned tables and scratch storage."""
