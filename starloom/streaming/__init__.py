"""Structured Streaming loads of landed order files."""
