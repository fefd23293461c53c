"""Reusable DataFrame transformations for requests, families, report metrics and skew-safe joins."""
