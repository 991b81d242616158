"""Threat detection and traffic analytics for HTTP logs, on Apache Spark."""

__version__ = "0.1.0"
