"""Host and cluster health monitoring based on the raw output of remote commands."""
