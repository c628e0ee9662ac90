"""Readers and writers for Parquet tables, CSV and JSON files, job outputs and scratch space."""
