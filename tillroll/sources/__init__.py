"""Table sources and sinks: parquet folders, CSV, JSON reports, JDBC."""
