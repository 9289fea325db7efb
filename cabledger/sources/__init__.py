"""Record schemas, and readers and writers for CSV files, Parquet tables and JSON."""
