"""Exports, interval copies, document loads, derived tables and text feeds."""
