"""Data sources and sinks: Parquet directories, the warehouse, CSV files and SQL databases."""
