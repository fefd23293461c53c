"""Readers for the source tables and for JSON request and figure files."""
