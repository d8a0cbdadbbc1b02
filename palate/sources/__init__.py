"""Readers and writers: typed table scans, CSV and text files."""
