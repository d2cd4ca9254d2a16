"""Models trained on historical runs, tasks and failures."""
