"""Detect clusters of insider buying in captured ownership filings with Apache Spark."""

__version__ = "0.1.0"
