"""Spark data processing jobs for a fleet of database servers."""

__version__ = "0.1.0"
