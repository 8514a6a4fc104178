"""Fraud detection rules, each a function that takes DataFrames and returns hits."""
