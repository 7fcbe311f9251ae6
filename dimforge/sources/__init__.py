"""Readers for the warehouse's inputs: Parquet tables and delivered CSV files."""

from dimforge.sources.tables import read_table, TABLES
from dimforge.sources.csv import csv_files, parse_csv

__all__ = ["read_table", "TABLES", "csv_files", "parse_csv"]
