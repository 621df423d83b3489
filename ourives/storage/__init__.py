"""Storage for tables and intermediate results, as plain Parquet on any Hadoop file system."""
