"""Table readers and writers: Parquet tables, CSV files, catalog metadata and snapshot folders."""
