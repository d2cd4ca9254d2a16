"""Scheduled batch jobs for task history, alerts, table availability and input loading."""
