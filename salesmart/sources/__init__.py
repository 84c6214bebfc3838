"""Readers for delivered files and stored tables, lineage, and table sinks."""
