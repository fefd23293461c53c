"""Data quality audits that detect and explain report errors caused by source data."""
