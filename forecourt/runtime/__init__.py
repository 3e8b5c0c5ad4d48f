"""What every layer needs from the cluster: shared storage, parallelism and a session."""
