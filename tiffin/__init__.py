"""Spark batch and streaming jobs for order and delivery analytics at a food-delivery shop."""

__version__ = "0.1.0"
