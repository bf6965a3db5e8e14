"""Ingest, archive, roll up, search and analyse ride events on Apache Spark."""

__version__ = "0.1.0"
