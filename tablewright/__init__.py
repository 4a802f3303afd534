"""Spark jobs for table maintenance, object ingestion and tabular classification."""

__version__ = "0.1.0"
