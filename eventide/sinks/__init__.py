"""Writers: Parquet tables, keyed upserts, text lines, console and quarantine splits."""
