"""Watermark-based incremental replication of source tables, and audits of the replicas."""
