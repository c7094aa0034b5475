"""Readers and writers for text files, Parquet tables, versioned tables and checkpoints."""
