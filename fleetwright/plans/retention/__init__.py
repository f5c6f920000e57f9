"""Retention for scheduler history tables and worker log files."""
