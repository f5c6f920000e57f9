"""Process-list snapshots: busy users, long-running queries and load."""
