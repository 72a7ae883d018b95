"""Spark jobs for a web service's access logs, metrics, load tests and contact book."""

__version__ = "0.1.0"
