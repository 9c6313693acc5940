"""Sources and sinks: Parquet tables, JSON Lines logs, message brokers and the weather services."""
