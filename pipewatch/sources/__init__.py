"""Readers for scheduler records, polled API responses and the live catalog."""
