"""Readers: CSV exports, Parquet folders, catalog tables and the landing folder."""
