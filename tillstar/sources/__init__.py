"""Readers and writers: declared schemas, Parquet/CSV files and JDBC."""
