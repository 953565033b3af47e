"""Data quality checks for declared table constraints, which Parquet does not enforce."""
