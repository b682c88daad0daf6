"""Readers: Parquet tables, feed lines, list files, JSON documents, binary files."""
