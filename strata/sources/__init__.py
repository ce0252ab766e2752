"""Sources and sinks: Parquet inputs, CSV landing, catalog tables, Avro snapshots, JDBC."""
