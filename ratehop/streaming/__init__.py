"""Incremental and Structured Streaming jobs over delivered rating files."""
