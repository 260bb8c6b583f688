"""Readers for tables, files, databases and message logs."""
