"""Readers and writers: landing JSON files and the Parquet layer tables."""
