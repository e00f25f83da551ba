"""Readers and writers: raw Parquet tables, headerless CSV dumps, XML post rows, text lines and reports."""
