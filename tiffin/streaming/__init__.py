"""Structured Streaming jobs. Each ``start_*`` function is an entry point and returns a ``Job``."""
