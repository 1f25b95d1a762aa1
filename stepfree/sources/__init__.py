"""Readers and writers for Parquet tables, folders of files, CSV in any layout and HTML pages."""
