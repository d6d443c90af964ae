"""Batch and streaming Spark pipelines for outbreak case reports and medical supply ledgers."""

__version__ = "0.1.0"
