"""Millrace: extract, clean, validate and warehouse data with Spark DataFrames."""

__version__ = "0.1.0"
