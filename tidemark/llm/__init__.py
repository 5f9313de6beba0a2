"""Preparing text for language-model training: scans, filters, scores,
deduplication, tokens and packing.  Nothing else in the library imports this."""
