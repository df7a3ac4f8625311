"""Sources and sinks: stored tables, API envelopes, NDJSON, Parquet, CSV and JDBC."""
