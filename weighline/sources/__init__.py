"""Readers and writers: Parquet and JDBC sources, landing, quarantine and sinks."""
