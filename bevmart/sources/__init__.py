"""Readers for Parquet tables, XML feeds, delimited text, workbooks and relational databases."""
