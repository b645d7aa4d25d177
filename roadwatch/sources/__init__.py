"""Readers and writers: report tables, raw report text, CSV and table sinks."""
