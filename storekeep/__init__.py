"""Spark jobs that load, document and monitor layered data warehouses."""

__version__ = "0.1.0"
