"""Monitoring jobs implemented as Structured Streaming queries over landing directories."""
