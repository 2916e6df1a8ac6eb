"""Sources and sinks: Parquet tables, CSV files, JDBC tables."""
