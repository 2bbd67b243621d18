"""Reading and writing: Parquet tables, JSON Lines change files, CSV exports
and text previews."""
