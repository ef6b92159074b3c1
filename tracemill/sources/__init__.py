"""Data sources and sinks: trace files, Parquet tables, ledgers and the warehouse."""
