"""Readers and writers for landing tables, stored tables, databases and files."""
