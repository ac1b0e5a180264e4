"""Structured Streaming jobs that incrementally update tables from the order-line feed."""
