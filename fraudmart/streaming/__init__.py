"""Structured Streaming jobs for data loading and alerting."""
