"""Readers for the fleet's tables, uploaded inbox databases and log files."""
