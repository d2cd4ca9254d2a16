"""Read-only analyses of the monitored workflows and tables."""
