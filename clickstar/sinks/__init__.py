"""Outputs: the Parquet warehouse, JDBC tables and debug consoles."""
