"""Data sources: databases, Parquet and text files, and in-memory lists."""
