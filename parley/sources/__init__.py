"""Sources and sinks: the landing area, raw log files and the Parquet event store."""
