"""Declared table schemas, readers and the folders the pipeline writes."""
