"""Test data builders and reference implementations for checking results."""
