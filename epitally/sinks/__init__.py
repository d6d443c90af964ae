"""Output sinks: keyed serving tables backed by Parquet or a database."""
