"""Data sources and sinks: Parquet folders, ticker lists, the provider API, CSV and JDBC."""
