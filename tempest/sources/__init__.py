"""Table sources and sinks: Parquet tables, landing folders and the fetcher."""
