"""Data sources and sinks: landed feed files and Parquet tables."""
