"""The fleet alert table and incident grouping. Alert delivery is left to the caller."""
