"""Layered e-commerce analytics on Spark: CSV feeds to bronze, validated silver tables and gold reports."""

__version__ = "0.1.0"
