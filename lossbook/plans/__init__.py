"""Build reports from requests: batch planning, report content, pages and the run log."""
