"""Sources: declared table schemas, Parquet and CSV readers, JDBC scans."""
