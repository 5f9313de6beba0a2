"""Structured Streaming publisher and receiver queries."""
