"""Structured Streaming jobs; see ``jobs`` for the streams and ``epochs`` for result tables."""
