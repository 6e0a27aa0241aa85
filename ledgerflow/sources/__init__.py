"""Readers and writers: Parquet tables, CSV deliveries and relational databases."""
