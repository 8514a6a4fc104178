"""Data quality checks for source data that would make the fraud rules give incorrect results."""
