"""Readers and writers: the Parquet tables, raw text logs and result exports."""
