"""Readers and writers: Parquet tables, delimited text, JSON, Avro, JDBC and HTML pages."""
