"""Spark jobs for e-commerce order analytics and data quality."""

__version__ = "0.1.0"
