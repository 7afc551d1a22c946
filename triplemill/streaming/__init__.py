"""Structured Streaming jobs that incrementally update stored graphs and tables."""
