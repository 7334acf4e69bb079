"""Reads of stored tables and uploaded files."""
