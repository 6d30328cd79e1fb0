"""Readers and writers for raw dumps, label files, Parquet tables and model directories."""
