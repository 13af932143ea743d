"""DataFrame operators: keyed merges, ordered scans, table builders and data quality checks."""
