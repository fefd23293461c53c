"""Metrics for the whole book of business, and benchmarks of requests against it."""
