"""Table sources and sinks: Parquet folders, CSV exports, databases and the warehouse."""
