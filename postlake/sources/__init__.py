"""Readers and writers for JSON Lines, text files, Parquet datasets and the partitioned table."""
