"""Structured Streaming versions of landing, validation and the reports."""
