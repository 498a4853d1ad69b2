"""Spark pipelines that build sales tables from raw JSON order and product feeds."""

__version__ = "0.1.0"
