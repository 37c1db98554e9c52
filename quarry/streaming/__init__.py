"""Structured Streaming over a message topic: decode, parse, append, aggregate."""
