"""Readers for the activity table, the code lists and delimited raw files."""
