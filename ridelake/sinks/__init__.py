"""Writers: Parquet and CSV files, published tables and incremental loads."""
