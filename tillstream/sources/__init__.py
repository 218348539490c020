"""I/O for CSV folders, Parquet tables, message topics and shared scratch storage."""
