"""Readers and writers: project tables, delimited text tables, CSV files and summary lines."""
