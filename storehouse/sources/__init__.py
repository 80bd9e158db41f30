"""Readers for the operational extracts: Parquet, JDBC and INSERT-statement dumps."""
