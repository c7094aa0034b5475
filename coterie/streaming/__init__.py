"""Structured Streaming jobs that incrementally update stored graphs, clusterings and matchings."""
