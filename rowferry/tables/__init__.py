"""Writable tables backed by a relational database or a folder of Parquet files."""
