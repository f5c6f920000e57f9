"""Schema catalog and dataset lineage."""
