"""Data sources: catalog tables, SQL queries, Parquet extracts, a star schema and CSV uploads."""
