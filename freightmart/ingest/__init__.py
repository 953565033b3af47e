"""CSV ingestion for the operational tables: parsing, pre-load validation, loading and export."""
