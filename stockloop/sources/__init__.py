"""Readers and writers: Parquet tables, job folders, message feeds and captured web files."""
