"""Readers and writers for input tables, delimited text, ZIP archives, reports and output tables."""
