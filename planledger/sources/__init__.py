"""Sources and sinks: Parquet tables, workbooks, CSV, JSON, JDBC and the month-partitioned warehouse."""
