"""Readers of the input tables: extracts, campaign files, weather payloads."""
