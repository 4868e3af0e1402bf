"""Readers for the airline feeds: recorded tables, raw files and streams."""
