"""Readers and sinks of the project's tables."""
