"""I/O for CSV batches, Parquet tables, bookmarks and shared scratch space."""
