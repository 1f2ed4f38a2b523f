"""Readers and writers for Parquet, Excel workbooks, CSV, relational databases and stored tables."""
