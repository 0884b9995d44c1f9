"""Readers and writers: Parquet tables, CSV folders and TopoJSON documents."""
