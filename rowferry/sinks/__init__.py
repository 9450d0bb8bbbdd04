"""Sinks other than a single table: SQL statements, text files and multi-table routing."""
