"""Data I/O: schema definitions, Parquet and CSV files, job outputs and table upserts."""
