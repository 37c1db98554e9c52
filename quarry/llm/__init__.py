"""Operators for preparing text corpora: deduplication, filtering, search and encoding."""
