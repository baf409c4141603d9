"""Batch and streaming analytics on Spark for tweets, books, movie ratings and friendship graphs."""

__version__ = "0.1.0"
