"""Order data sources: Parquet tables, CSV exports and a normalised warehouse."""
