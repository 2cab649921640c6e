"""Readers and writers: Parquet tables, raw text logs, delimited files, corpora and model files."""
