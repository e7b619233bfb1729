"""Output sinks: Parquet tables, tables written incrementally by batch, and sorted text files."""
