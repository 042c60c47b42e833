"""Sources and sinks: Parquet table folders, raw JSON run files, CSV snapshots,
stored board pages, JDBC."""
