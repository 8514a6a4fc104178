"""Readers for the bank's source data: landing directories, text files, workbooks and feeds."""
