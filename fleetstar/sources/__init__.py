"""Readers and writers: source tables, the Parquet lake, the warehouse and JDBC databases."""
