"""Storage for job output: Parquet and JSON directories with atomic commits."""
