"""Readers and writers for input tables, message feeds, CSV imports and stored tables."""
