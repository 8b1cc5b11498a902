"""Sources and sinks: Parquet tables, landed files and their decoders."""
