"""Data sources and sinks: text files, workbooks, Parquet tables and relational databases."""
