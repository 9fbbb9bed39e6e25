"""Data sources and sinks: Parquet and CSV directories, databases and message topics."""
