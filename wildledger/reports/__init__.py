"""Read-only audits and summaries of source and target data."""
